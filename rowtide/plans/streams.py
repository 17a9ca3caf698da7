"""Plans that run each streaming job until it has processed all of the dataset's files.

The backlog spans many days, so state is partitioned by day instead of the usual hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.conversions import TEXT
from rowtide.functions.times import DAYS
from rowtide.operators.envelopes import with_key_columns
from rowtide.sales import SALES, SALES_TOPIC, SOURCE_SCHEMA, TOPIC_PREFIX
from rowtide.sources.catalog import qualified_name
from rowtide.sources.dataset import Dataset
from rowtide.streaming.activity import ChangeRates, EditSessions
from rowtide.streaming.audit import LandingAudit
from rowtide.streaming.dedup import DeduplicatedLog
from rowtide.streaming.evolution import EvolvingReplication
from rowtide.streaming.fanout import TableFanout
from rowtide.streaming.replicate import replicate
from rowtide.streaming.runner import DRAIN, Pace
from rowtide.streaming.strict import StrictReplication
from rowtide.streaming.totals import RunningTotals
from rowtide.streaming.versions import VersionHistory
from rowtide.workspace import scratch_folder, unique_name


def stream_replicate_job(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Stream the log into a new replica with a serving view and return the replica."""
    path, checkpoint = _create_stream_paths(spark, "replicate")
    log_path = Dataset(spark, data_dir).path("change_log")
    database = unique_name("replicate")
    replicate(spark, SALES, log_path, path, checkpoint, database=database, pace=pace)
    return spark.table(qualified_name(database, SALES.name))


def stream_strict_merge_job(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Replicate the log without upserts: only inserts create rows and only updates modify them."""
    path, checkpoint = _create_stream_paths(spark, "strict")
    job = StrictReplication(
        spark, SALES, Dataset(spark, data_dir).path("change_log"), path
    )
    job.start(checkpoint, pace)
    return job.replica.rows().select(*SALES.columns, "merged_batch")


def stream_topic_schema_evolution(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Replicate directly from the topic, evolving the replica schema as source columns are added.

    The result includes the two columns added to the sales table, which are null until they appear.
    """
    path, checkpoint = _create_stream_paths(spark, "evolution")
    job = EvolvingReplication(spark, SALES, SALES_TOPIC, path)
    job.start(
        Dataset(spark, data_dir).stream("topic_records", pace.max_files),
        checkpoint,
        pace,
    )
    output_spec = SALES.widened({"channel": TEXT, "discount_pct": TEXT})
    replica_df = job.replica.rows().to(output_spec.row_schema)
    return replica_df.withColumn("discount_pct", F.col("discount_pct").try_cast("long"))


def stream_multi_table_fanout(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Replicate each table in the source schema to its own target and return all target rows."""
    path, checkpoint = _create_stream_paths(spark, "fanout")
    job = TableFanout(spark, path, SOURCE_SCHEMA, TOPIC_PREFIX)
    job.start(
        Dataset(spark, data_dir).stream("captured_changes", pace.max_files),
        checkpoint,
        pace,
    )
    logged_count = F.zeroifnull(F.array_size("logged_cols")).alias("logged_count")
    return job.read().select(
        "table_name", "row_key", "topic", "op", "ts_ms", "seq", logged_count
    )


def stream_province_totals(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Maintain running totals by province and category, retracting superseded values."""
    path, checkpoint = _create_stream_paths(spark, "totals")
    job = RunningTotals(
        spark, SALES, path, groups=["province", "gd_cat"], measure="quantity"
    )
    job.start(
        Dataset(spark, data_dir).stream("change_log", pace.max_files), checkpoint, pace
    )
    return job.read()


def stream_version_history(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Maintain an SCD Type 2 history of each line item's quantity and province from the stream."""
    path, checkpoint = _create_stream_paths(spark, "versions")
    job = VersionHistory(spark, SALES.narrowed("quantity", "province"), path, DAYS)
    job.start(
        Dataset(spark, data_dir).stream("change_log", pace.max_files), checkpoint, pace
    )
    return job.read().select(
        "id", "valid_from_ms", "valid_to_ms", "closed_by", "seq", "quantity", "province"
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Stream the log into a deduplicated log and return its change events."""
    path, checkpoint = _create_stream_paths(spark, "dedup")
    job = DeduplicatedLog(spark, SALES, path, DAYS)
    job.start(
        Dataset(spark, data_dir).stream("change_log", pace.max_files), checkpoint, pace
    )
    return with_key_columns(job.read(), SALES).select(
        "id",
        "op",
        "ts_ms",
        F.col("before.QUANTITY").alias("before_quantity"),
        F.col("after.QUANTITY").alias("after_quantity"),
    )


def stream_change_rate_windows(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Count inserts, updates and deletes in one-hour windows that slide every 15 minutes."""
    path, checkpoint = _create_stream_paths(spark, "rates")
    job = ChangeRates(spark, SALES, path)
    job.start(
        Dataset(spark, data_dir).stream("change_log", pace.max_files), checkpoint, pace
    )
    return job.read()


def stream_edit_sessions(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Sessionize each line item's changes to identify frequently edited rows."""
    path, checkpoint = _create_stream_paths(spark, "sessions")
    job = EditSessions(spark, SALES, path, period=DAYS)
    job.start(
        Dataset(spark, data_dir).stream("change_log", pace.max_files), checkpoint, pace
    )
    return job.read()


def stream_landing_audit(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Reconcile the sales topic with the change log to report which records have landed."""
    dataset = Dataset(spark, data_dir)
    path, checkpoint = _create_stream_paths(spark, "audit")
    job = LandingAudit(spark, SALES, SALES_TOPIC, path, DAYS)
    records_df, log_df = (
        dataset.stream(table, pace.max_files)
        for table in ("topic_records", "change_log")
    )
    job.start(records_df, log_df, checkpoint, pace)
    return job.read()


def _create_stream_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Return new output and checkpoint paths for a stream."""
    scratch_dir = scratch_folder(spark, purpose)
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"
