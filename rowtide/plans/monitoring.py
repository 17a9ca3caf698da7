"""Health reports for the change feed and replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.analytics import estimates
from rowtide.analytics.anomalies import detect_hourly_anomalies
from rowtide.operators import delivery
from rowtide.operators.capture import filter_by_source_schema
from rowtide.operators.lag import table_lag
from rowtide.sales import SALES, SOURCE_SCHEMA
from rowtide.sources.dataset import Dataset
from rowtide.tables.bookmarks import latest_bookmarks
from rowtide.workspace import save_output


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's replication lag behind capture, in changes and milliseconds."""
    data = Dataset(spark, data_dir)
    captured_changes = filter_by_source_schema(
        data.read("captured_changes"), SOURCE_SCHEMA
    )
    return table_lag(captured_changes, latest_bookmarks(data.read("cdc_watermark")))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-order events and their lateness, to help choose a lookback window."""
    return delivery.find_late_events(Dataset(spark, data_dir).changes(), SALES.key)


def bookmark_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that need a backfill because a timestamp bookmark skips their latest change."""
    return delivery.find_keys_missed_by_bookmark(
        Dataset(spark, data_dir).changes(), SALES.key
    )


def lookback_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: Sequence[int] = (0, 1, 3, 6, 12, 24, 72, 168),
) -> DataFrame:
    """Count the deliveries and keys the batch job would still miss with each lookback window."""
    return delivery.compute_lookback_losses(
        Dataset(spark, data_dir).changes(), SALES.key, hours
    )


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate changes caused by repeated ingestion or redelivery."""
    return delivery.find_duplicate_deliveries(
        Dataset(spark, data_dir).read("change_log"), SALES
    )


def image_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing changes by finding events inconsistent with their row's previous state."""
    return delivery.find_continuity_errors(
        Dataset(spark, data_dir).read("change_log"), SALES
    )


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose update and delete volume deviates from the usual daily pattern."""
    changes = Dataset(spark, data_dir).changes()
    return detect_hourly_anomalies(
        changes.filter(F.col("op").isin("u", "d")), SALES.key
    )


def approx_commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency from source change to commit."""
    data = Dataset(spark, data_dir)
    return estimates.compute_commit_latency(
        data.read("change_log"), data.read("commit_log")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the rows, invoices, products and cities that are heavy hitters in the change feed."""
    dimensions = ["id", "invoice_id", "gd_barcode", "city"]
    return estimates.find_heavy_hitters(
        Dataset(spark, data_dir).changes(), dimensions, share
    )


def approx_rolling_changed_keys(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save daily changed-key sketches and estimate daily, weekly and cumulative distinct counts."""
    sketches = estimates.daily_key_sketches(
        Dataset(spark, data_dir).changes(), SALES.key
    )
    return estimates.estimate_rolling_changed_keys(
        save_output(sketches, output, "daily_key_sketches")
    )
