"""Flattening, validating and rewriting the landed change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs.maintenance import quarantine
from rowtide.operators.compaction import compact_log
from rowtide.operators.delivery import compute_batch_counts
from rowtide.operators.envelopes import flatten, flatten_with_fallback, with_key_columns
from rowtide.sales import SALES
from rowtide.sources.changelog import HOUR_FOLDER, read_hourly_log, write_hourly_log
from rowtide.sources.dataset import Dataset
from rowtide.workspace import save_output, scratch_folder


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the log's valid envelopes and cast their columns to the replica's types."""
    return Dataset(spark, data_dir).changes()


def flatten_with_before_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten envelopes as partial images, falling back to ``before`` for nulls in ``after``."""
    log = Dataset(spark, data_dir).read("change_log")
    return flatten_with_fallback(log, SALES).drop("batch_id")


def quarantine_invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that cannot be applied correctly and return each with its reason."""
    log = Dataset(spark, data_dir).read("change_log")
    quarantined = quarantine(
        log, SALES, f"{scratch_folder(spark, 'quarantine')}/events"
    )
    return (
        with_key_columns(quarantined, SALES)
        .groupBy("seq", "batch_id", "id", "op", "ts_ms", "reason", "dropped")
        .agg(F.count("*").alias("copies"))
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per batch and flag batches with no changes to merge."""
    data = Dataset(spark, data_dir)
    return compute_batch_counts(data.read("change_log"), SALES, data.read("commit_log"))


def compact_change_log(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon_ms: int = 1_741_600_800_000,
    output: str | None = None,
) -> DataFrame:
    """Write a log without events superseded before ``horizon_ms`` and return the retained events."""
    log = Dataset(spark, data_dir).read("change_log")
    compacted = save_output(
        compact_log(log, SALES, horizon_ms), output, "compacted_log"
    )
    retained_events = flatten(compacted, SALES, convert=False)
    return retained_events.select(
        "seq", "batch_id", "id", "op", "ts_ms", "quantity", "folded"
    )


def log_partition_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log partitioned by event hour and return per-partition statistics."""
    path = f"{scratch_folder(spark, 'hourly_log')}/log"
    write_hourly_log(Dataset(spark, data_dir).read("change_log"), path)
    return (
        read_hourly_log(spark, path, SALES)
        .groupBy(HOUR_FOLDER)
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )
