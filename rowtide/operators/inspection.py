"""First looks at tables and topics: previews, samples, column profiles and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowtide.functions.conversions import WIDE_INTEGER
from rowtide.functions.measures import high_water, total
from rowtide.functions.text import quote_name
from rowtide.operators.envelopes import overflows_bigint
from rowtide.operators.joins import lookup_join
from rowtide.sources.topic import decode
from rowtide.spec import TableSpec


def filter_lowest_keys(rows: DataFrame, key: str, count: int) -> DataFrame:
    """All rows of the ``count`` lowest distinct keys, without shuffling the other keys.

    The least keys of different hash groups are distinct, so the ``count``-th of them is an upper
    bound, and with many groups a tight one. Parquet statistics then skip the rest of the table.
    """
    minima = rows.groupBy(F.hash(key) % (100 * count)).agg(F.min(key).alias(key))
    lowest_minima = minima.orderBy(key).take(count)
    if len(lowest_minima) == count:
        rows = rows.filter(F.col(key) <= lowest_minima[-1][key])
    return rows.join(
        rows.select(key).distinct().orderBy(key).limit(count), key, "left_semi"
    )


def sample_per_group(
    rows: DataFrame, key: Sequence[str], group: str, size: int, seed: int
) -> DataFrame:
    """Up to ``size`` rows of each group, drawn without replacement, with ``<group>_rows``.

    Rows are drawn in the order of a seeded hash of their unique key, so a seed gives the same
    sample however the input is ordered or split.
    """
    shuffled = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), *key), *key)
    drawn = rows.withColumn("_draw", F.row_number().over(shuffled)).filter(
        F.col("_draw") <= size
    )
    sizes = rows.groupBy(group).agg(F.count("*").alias(f"{group}_rows"))
    return lookup_join(drawn.drop("_draw"), sizes, [group])


def profile_columns(source_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Exact counts of nulls, distinct values, blanks and overflows per column, from one scan."""
    # As local text, two instants could look the same where clocks are put back.
    instants = [name for name, kind in source_rows.dtypes if kind == "timestamp"]
    as_text = [
        f"CAST({name} AS STRING) AS {name}" for name in map(quote_name, spec.columns)
    ]
    cells = (
        source_rows.withColumns({name: F.unix_micros(name) for name in instants})
        .selectExpr(*as_text)
        .unpivot([], list(spec.columns), "column_name", "value")
    )
    frequencies = cells.groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    # Every column gets its row, even if the table is empty.
    declared = source_rows.sparkSession.sql(
        "SELECT explode(?) AS column_name", args=[list(spec.columns)]
    )

    name = F.col("column_name")
    value = F.col("value")
    rows = F.col("rows")
    is_text = name.isin(
        [n for n, kind in spec.columns.items() if kind.log == StringType()]
    )
    is_wide = name.isin([n for n, kind in spec.columns.items() if kind == WIDE_INTEGER])
    too_large = is_wide & overflows_bigint(value)
    return (
        frequencies.unionByName(declared, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(rows).alias("total_rows"),
            total(F.when(value.isNull(), rows)).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.when(is_text, total(F.when(F.trim(value) == "", rows))).alias(
                "blank_rows"
            ),
            F.when(is_text, F.max(F.length(value))).cast("long").alias("max_length"),
            F.when(is_wide, total(F.when(too_large, rows))).alias("overflow_rows"),
        )
    )


def profile_field_usage(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Which fields the after images of a topic's records carry, how often and since when."""
    images = decode(records.drop("record_key").distinct(), "after map<string,string>")
    # Images come in very few shapes, so they are counted by shape before fields are spread out.
    shape = F.map_entries(F.transform_values("after", lambda _, value: value.isNull()))
    shapes = (
        images.filter(F.isnotnull("after"))
        .groupBy(shape.alias("shape"))
        .agg(
            F.count("*").alias("images"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    fields = (
        shapes.select(
            "*",
            F.posexplode_outer(F.array_distinct("shape")).alias("position", "field"),
        )
        .groupBy(F.col("field.key").alias("field_name"))
        .agg(
            F.sum("images").alias("present"),
            total(F.when(F.col("field.value"), F.col("images"))).alias("null_values"),
            total(F.when(F.zeroifnull("position") == 0, F.col("images"))).alias(
                "leading"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    # Each image is counted once under its leading field. The window sees one row per field.
    all_images = F.sum("leading").over(Window.partitionBy())
    return fields.select(
        "field_name",
        F.col("field_name").isin(spec.image_schema.names).alias("declared"),
        "present",
        "null_values",
        (all_images - F.col("present")).alias("absent"),
        "first_seen",
        "last_seen",
    ).filter(F.isnotnull("field_name"))


def profile_partition_skew(records: DataFrame) -> DataFrame:
    """What each partition of each topic holds, with copies of a record counted once.

    ``top_key_records`` shows whether one key is the reason for a busy partition. ``shared_keys``
    counts the keys that another partition has too, so that offsets cannot order their changes.
    """
    partition = ["topic", "partition_no"]
    keyed = F.isnotnull("record_key")
    tombstone = F.isnull("record_value").alias("tombstone")
    # This window sees one row per partition.
    partitions = F.count("*").over(Window.partitionBy("topic", "record_key"))
    return (
        records.select(*partition, "offset_no", "record_key", tombstone)
        .distinct()
        .groupBy(*partition, "record_key")
        .agg(F.count("*").alias("records"), F.count_if("tombstone").alias("tombstones"))
        .withColumn("shared", keyed & (partitions > 1))
        .groupBy(*partition)
        .agg(
            F.sum("records").alias("records"),
            F.sum("tombstones").alias("tombstones"),
            F.count_if(keyed).alias("distinct_keys"),
            high_water(F.when(keyed, F.col("records"))).alias("top_key_records"),
            F.count_if("shared").alias("shared_keys"),
        )
    )
