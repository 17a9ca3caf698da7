"""Build change events from source rows and route a multi-table change feed by table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from rowtide.functions.text import ascii_upper, quote_name, topic_name
from rowtide.operators.envelopes import OPS
from rowtide.operators.latest import LOG_ORDER, latest_per_key
from rowtide.spec import TableSpec

# New column values of a captured change, as strings. An update may list only the changed columns.
LOGGED_COLUMNS = ArrayType(
    StructType().add("col_name", StringType()).add("col_value", StringType())
)


def cast_to_log_types(source_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast source columns to the types used in change events."""
    return source_df.selectExpr(
        *[
            f"{_log_column_sql(spec, name)} AS {quote_name(name)}"
            for name in spec.columns
        ]
    )


def cast_to_replica_types(source_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert source rows to the types and values that the replica is expected to store."""
    return source_df.selectExpr(
        *[
            f"{col_type.to_replica.format(_log_column_sql(spec, name))} AS {quote_name(name)}"
            for name, col_type in spec.columns.items()
        ]
    )


def build_snapshot_events(
    source_df: DataFrame, spec: TableSpec, ts_ms: int
) -> DataFrame:
    """Build one snapshot event (``r``) per source row."""
    images = _to_images(cast_to_log_types(source_df, spec), spec, "after")
    return _to_events(images, spec, F.lit("r"), ts_ms)


def build_delete_events(df: DataFrame, spec: TableSpec, ts_ms: int) -> DataFrame:
    """Build one delete event per row. ``df`` must already be cast to the log types."""
    return _to_events(_to_images(df, spec, "before"), spec, F.lit("d"), ts_ms)


def capture_changes(
    old_df: DataFrame, new_df: DataFrame, spec: TableSpec, ts_ms: int
) -> DataFrame:
    """Diff two snapshots into insert, update and delete events with full row images.

    Intermediate row states between the two snapshots are not captured.
    """
    # Compare rows before casting, because a lossy conversion may hide a difference.
    changed_df = (
        _to_images(old_df, spec, "before")
        .join(_to_images(new_df, spec, "after"), list(spec.key), "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .selectExpr(_log_image_sql(spec, "before"), _log_image_sql(spec, "after"))
    )
    return build_change_events(changed_df, spec, ts_ms)


def build_change_events(images: DataFrame, spec: TableSpec, ts_ms: int) -> DataFrame:
    """Build change events, inferring the operation from the ``before`` and ``after`` images."""
    op = F.when(F.isnull("before"), "c").when(F.isnull("after"), "d").otherwise("u")
    return _to_events(images, spec, op, ts_ms)


def with_topic(changes: DataFrame, prefix: str) -> DataFrame:
    """Add a ``topic`` column of the form ``<prefix>.<schema>.<table>``."""
    parts = F.lit(prefix), F.col("schema_name"), F.col("table_name")
    return changes.withColumn("topic", topic_name(*parts))


def route_tables(changes: DataFrame, include: Sequence[str], prefix: str) -> DataFrame:
    """Filter to the listed ``schema.table`` names, ignoring ASCII case, and add a ``topic``."""
    table = ascii_upper(F.concat_ws(".", "schema_name", "table_name"))
    included_tables = [ascii_upper(F.lit(name)) for name in include]
    return with_topic(changes.filter(table.isin(included_tables)), prefix)


def filter_by_source_schema(changes: DataFrame, schema_name: str) -> DataFrame:
    """Filter changes to one source schema and lowercase the table names to match bookmarks."""
    schema_changes = changes.filter(F.col("schema_name") == schema_name)
    return schema_changes.withColumn("table_name", F.lower("table_name"))


def is_valid_change() -> Column:
    """Return a predicate for changes with a known operation and a non-null key."""
    return F.col("op").isin(*OPS) & F.col("row_key").isNotNull()


def merge_partial_images(changes: DataFrame) -> DataFrame:
    """Merge partial updates into the current value of each column of each row.

    An insert, snapshot read or delete resets all of a row's columns. A column's current value is
    therefore its latest logged value, unless that predates the row's latest reset. Both are top-1
    aggregations, which avoids replaying each row's changes in order.
    """
    key_cols = ["schema_name", "table_name", "row_key"]
    op = F.col("op")
    named_entries = F.filter("logged_cols", lambda entry: entry.col_name.isNotNull())
    entries = F.coalesce(F.when(op != "d", named_entries), F.array())
    # An entry with a null column name marks a row reset.
    entries = F.when(op == "u", entries).otherwise(
        F.concat(F.array(F.lit(None)), entries)
    )
    assignments = (
        changes.filter(is_valid_change())
        .select(*key_cols, *LOG_ORDER, F.posexplode(entries).alias("position", "entry"))
        .select(*key_cols, *LOG_ORDER, "position", "entry.col_name", "entry.col_value")
    )
    latest = latest_per_key(
        assignments, [*key_cols, "col_name"], [*LOG_ORDER, "position"]
    )

    log_position = F.struct(*LOG_ORDER)
    reset_at = F.max(F.when(F.isnull("col_name"), log_position)).over(
        Window.partitionBy(*key_cols)
    )
    return (
        latest.withColumn("is_set", F.coalesce(log_position >= reset_at, F.lit(True)))
        .filter(F.col("is_set") & F.col("col_name").isNotNull())
        .select(*key_cols, "col_name", "col_value", F.col("seq").alias("set_seq"))
    )


def _to_images(df: DataFrame, spec: TableSpec, image: str) -> DataFrame:
    fields = [
        f"{quote_name(name)} AS {quote_name(name.upper())}" for name in spec.columns
    ]
    key_cols = map(quote_name, spec.key)
    return df.selectExpr(*key_cols, f"struct({', '.join(fields)}) AS {image}")


def _to_events(images: DataFrame, spec: TableSpec, op: Column, ts_ms: int) -> DataFrame:
    """Wrap row images in event envelopes, using null for a missing ``before`` or ``after``."""
    null = F.lit(None).cast(spec.image_schema)
    cols = [
        name if name in images.columns else null.alias(name)
        for name in ("before", "after")
    ]
    return images.select(
        *cols, op.alias("op"), F.lit(ts_ms).cast("long").alias("ts_ms")
    )


def _log_image_sql(spec: TableSpec, image: str) -> str:
    """Return SQL that casts a row image from source types to log types."""
    fields = ", ".join(
        f"{_log_column_sql(spec, name, image)} AS {quote_name(name.upper())}"
        for name in spec.columns
    )
    return f"if({image} IS NULL, NULL, struct({fields})) AS {image}"


def _log_column_sql(spec: TableSpec, column: str, image: str | None = None) -> str:
    """Return SQL that casts a source column, or its field in ``image``, to its log type."""
    col_type = spec.columns[column]
    col_ref = f"{image}.{quote_name(column.upper())}" if image else quote_name(column)
    return f"CAST({col_type.to_log.format(col_ref)} AS {col_type.log.simpleString()})"
