"""Plans for storing, serving, exporting and validating the replica."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import epoch_ms
from rowtide.jobs.erasure import IMAGES, erase_deleted_identifiers
from rowtide.jobs.maintenance import export_sorted, repair
from rowtide.operators.capture import cast_to_log_types, cast_to_replica_types
from rowtide.operators.compaction import deduplicate_by_key
from rowtide.operators.envelopes import flatten
from rowtide.operators.inspection import filter_lowest_keys, sample_per_group
from rowtide.operators.key_filter import build_key_filter, filter_definitely_absent
from rowtide.operators.reconcile import (
    compare_key_ranges,
    differences,
    classify_drift_causes,
)
from rowtide.operators.versions import changes_as_of
from rowtide.sales import SALES, SALES_TOPIC
from rowtide.sources import catalog
from rowtide.sources.dataset import PRIOR_DUMP_MS, SCHEMAS, Dataset
from rowtide.sources.topic import parse_topic_events
from rowtide.tables.replica import Replica
from rowtide.workspace import save_output, scratch_folder, unique_name


def fact_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dataset's replica as an external table and publish its dashboard view."""
    database = unique_name("serving")
    catalog.create_database(spark, database, scratch_folder(spark, "serving"))
    table = catalog.qualified_name(database, SALES.name)
    path = Dataset(spark, data_dir).path("replica_rows")
    catalog.register_parquet(spark, table, path, SCHEMAS["replica_rows"])
    return spark.table(catalog.publish_serving_view(spark, SALES, database))


def bucketed_replica_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the replica bucketed by key, reopen it and return each row with its bucket ID."""
    path = f"{scratch_folder(spark, 'buckets')}/replica"
    database = unique_name("buckets")
    replica_df = Dataset(spark, data_dir).read("replica_rows")
    Replica(spark, SALES, path, database=database).load(replica_df)
    reopened = Replica(spark, SALES, path, database=database)
    # Spark appends the bucket ID to the name of each bucketed file.
    bucket = (
        F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1)
        .cast("int")
        .alias("bucket")
    )
    base_df = spark.table(reopened.tables.base(reopened.tables.head())[0])
    return base_df.select(*SALES.columns, "last_updated", bucket)


def sorted_replica_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the replica in ascending key order and return each exported row with its rank."""
    replica_df = Dataset(spark, data_dir).read("replica_rows")
    path = output or f"{scratch_folder(spark, 'export')}/rows"
    return export_sorted(replica_df, SALES.single_key, path).select(
        "id_rank", *replica_df.columns
    )


def replica_duplicate_cleanup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a deduplicated replica, keeping the most recently written row for each key."""
    replica_df = Dataset(spark, data_dir).read("replica_rows")
    return save_output(deduplicate_by_key(replica_df, SALES), output, "cleaned_replica")


def expire_delete_markers(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: datetime = datetime(2025, 3, 8, tzinfo=timezone.utc),
) -> DataFrame:
    """Replicate the log, purge delete markers older than ``horizon`` and return the stored rows."""
    replica = Replica(spark, SALES, f"{scratch_folder(spark, 'expiry')}/replica")
    replica.merge(Dataset(spark, data_dir).changes())
    replica.compact(forget_deletes_before_ms=epoch_ms(horizon))
    is_marker = (F.col("op") == "d").alias("is_marker")
    return replica.stored().select(*SALES.columns, "ts_ms", is_marker)


def preview_source_and_replica(
    spark: SparkSession, data_dir: str, *, keys: int = 10
) -> DataFrame:
    """Return the rows with the lowest keys in the source and the replica, using replica types."""
    dataset = Dataset(spark, data_dir)
    source_df = cast_to_replica_types(
        dataset.read("source_now").orderBy("id").limit(keys), SALES
    )
    replica_df = filter_lowest_keys(
        dataset.read("replica_rows"), SALES.single_key, keys
    )
    return source_df.select(F.lit("source").alias("hop"), *SALES.columns).union(
        replica_df.select(F.lit("replica"), *SALES.columns)
    )


def reconcile_source_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every key that is missing, extra, duplicated or changed in the replica."""
    dataset = Dataset(spark, data_dir)
    source_df = cast_to_replica_types(dataset.read("source_now"), SALES)
    return differences(source_df, dataset.read("replica_rows"), SALES)


def reconcile_id_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    dumped_ms: int = PRIOR_DUMP_MS,
    width: int = 32,
) -> DataFrame:
    """Reconcile the log with the prior dump to find key ranges that need a new snapshot."""
    dataset = Dataset(spark, data_dir)
    changes_df = flatten(dataset.read("change_log"), SALES, convert=False)
    source_df = cast_to_log_types(dataset.read("source_prior"), SALES)
    return compare_key_ranges(
        source_df, changes_df.filter(F.col("ts_ms") <= dumped_ms), SALES, width
    )


def repair_replica(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2025, 3, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Repair a copy of the replica from the source and return each row with the action taken."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = scratch_folder(spark, "repair")
    replica = Replica(spark, SALES, f"{scratch_dir}/replica")
    replica.load(dataset.read("replica_rows"))
    repair(replica, dataset.read("source_now"), f"{scratch_dir}/corrections", now)
    op = F.col("op")
    action = F.when(op == "c", "inserted").when(op == "u", "replaced").otherwise("kept")
    return replica.rows().select(*SALES.columns, "last_updated", action.alias("action"))


def approx_missing_keys(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find nearly all source keys missing from the replica, using a persisted key filter."""
    dataset = Dataset(spark, data_dir)
    key_filter = save_output(
        build_key_filter(dataset.read("replica_rows"), SALES.key), output, "key_filter"
    )
    source_df = dataset.read("source_now").select("id", "invoice_id", "province")
    return filter_definitely_absent(source_df, SALES.key, key_filter)


def audit_sample_by_province(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of source rows, stratified by province, for manual audit."""
    source_df = Dataset(spark, data_dir).read("source_now")
    audit_df = source_df.select("id", "province", "invoice_id", "quantity")
    return sample_per_group(audit_df, SALES.key, "province", size, seed)


def replica_row_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest change for each replica row as of the row's write time."""
    dataset = Dataset(spark, data_dir)
    writes_df = dataset.read("replica_rows").select("id", "last_updated")
    return changes_as_of(writes_df, "last_updated", dataset.changes(), SALES.key)


def trace_replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each drifted key as needing a log replay, topic landing or a new snapshot."""
    dataset = Dataset(spark, data_dir)
    source_df = cast_to_replica_types(dataset.read("source_now"), SALES)
    topic_df = flatten(
        parse_topic_events(dataset.read("topic_records"), SALES_TOPIC, SALES), SALES
    )
    return classify_drift_causes(
        source_df, dataset.read("replica_rows"), dataset.changes(), topic_df, SALES
    )


def erase_departed_buyers_job(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rewrite the log and replica, erasing buyer identifiers that are no longer in the source.

    Returns the remaining identifiers and the ``erased`` count for each row image and replica row.
    """
    dataset = Dataset(spark, data_dir)
    identifier_cols = ["ncode_masked", "mobile_masked"]
    tables = map(dataset.read, ["source_now", "change_log", "replica_rows"])
    log_df, replica_df = erase_deleted_identifiers(
        *tables, identifier_cols, output or scratch_folder(spark, "erasure")
    )

    def summarize_image(image: str) -> Column:
        erased_count = F.size(
            F.filter("erased_from", lambda field: field.startswith(image))
        )
        values = [
            F.col(image)[name.upper()].alias(name) for name in ["id", *identifier_cols]
        ]
        row = F.struct(
            F.lit(image).alias("held_in"), "seq", *values, erased_count.alias("erased")
        )
        return F.when(F.isnotnull(image), row)

    images_df = log_df.select(
        F.inline(F.array_compact(F.array(*map(summarize_image, IMAGES))))
    )
    return images_df.union(
        replica_df.select(
            F.lit("replica"), F.lit(None), "id", *identifier_cols, F.size("erased_from")
        )
    )
