"""Plans for reading, landing and maintaining broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAYS
from rowtide.operators.compaction import compact_records
from rowtide.operators.envelopes import image_column_exprs
from rowtide.operators.inspection import profile_field_usage, profile_partition_skew
from rowtide.operators.lag import consumer_lag
from rowtide.sales import SALES, SALES_TOPIC
from rowtide.sources.dataset import Dataset
from rowtide.sources.topic import RECORD_ID_COLUMNS, inspect_records, printable_key
from rowtide.streaming.landing import TopicLanding
from rowtide.streaming.runner import DRAIN, Pace
from rowtide.workspace import save_output, scratch_folder


def scan_topic_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct record's topic, partition, offset, status and main envelope fields."""
    records_df = Dataset(spark, data_dir).read("topic_records")
    return (
        inspect_records(records_df, SALES.narrowed("quantity"))
        .selectExpr(
            *RECORD_ID_COLUMNS,
            "appended_at",
            "value_bytes",
            "status",
            "key.ID AS key_id",
            "event.op",
            "event.ts_ms",
            "event.before.ID AS before_id",
            "event.after.ID AS after_id",
            "event.after.QUANTITY AS after_quantity",
        )
        .distinct()
    )


def land_topic_job(
    spark: SparkSession, data_dir: str, *, pace: Pace = DRAIN
) -> DataFrame:
    """Land the sales topic as Parquet partitioned by day and return the landed change events."""
    scratch_dir = scratch_folder(spark, "landing")
    paths = f"{scratch_dir}/log", f"{scratch_dir}/state"
    job = TopicLanding(spark, SALES, SALES_TOPIC, *paths, period=DAYS)
    records_df = Dataset(spark, data_dir).stream("topic_records", pace.max_files)
    job.start(records_df, f"{scratch_dir}/checkpoint", pace)
    image_exprs = image_column_exprs(SALES, "before", "after")
    return job.landed().selectExpr(*RECORD_ID_COLUMNS, "op", "ts_ms", *image_exprs)


def compact_topic(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write and return the latest record per key, dropping keys that end in a tombstone."""
    records_df = Dataset(spark, data_dir).read("topic_records")
    return save_output(compact_records(records_df), output, "compacted_topics").select(
        *RECORD_ID_COLUMNS,
        "appended_at",
        printable_key(),
        F.octet_length("record_value").cast("long").alias("value_bytes"),
        "superseded",
    )


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields observed in the sales topic's row images and when each first appeared."""
    records_df = Dataset(spark, data_dir).read("topic_records")
    return profile_field_usage(records_df.filter(F.col("topic") == SALES_TOPIC), SALES)


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record and key skew across partitions to help diagnose uneven lag."""
    return profile_partition_skew(Dataset(spark, data_dir).read("topic_records"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's committed offset and lag per partition."""
    dataset = Dataset(spark, data_dir)
    return consumer_lag(dataset.read("offset_commits"), dataset.read("topic_records"))
