"""Change data capture (CDC) plans that produce change events from the source database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.measures import line_totals
from rowtide.jobs.capture import (
    append_dump_changes,
    resnapshot_mismatched_ranges,
    write_initial_snapshot,
)
from rowtide.jobs.chain import replicate_dumps
from rowtide.operators.capture import merge_partial_images, route_tables
from rowtide.operators.envelopes import flatten, image_column_exprs, with_key_columns
from rowtide.operators.inspection import profile_columns
from rowtide.operators.joins import lookup_join
from rowtide.sales import SALES, SALES_TOPIC, SOURCE_TABLE, TOPIC_PREFIX
from rowtide.sources.catalog import qualified_name
from rowtide.sources.changelog import read_log
from rowtide.sources.dataset import NEW_DUMP_MS, PRIOR_DUMP_MS, Dataset
from rowtide.workspace import scratch_folder, unique_name


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column to detect incompatible values before replication."""
    return profile_columns(Dataset(spark, data_dir).read("source_now"), SALES)


def initial_snapshot_job(
    spark: SparkSession, data_dir: str, *, dumped_ms: int = PRIOR_DUMP_MS
) -> DataFrame:
    """Initialize a change log with a snapshot event for every row of the earlier dump."""
    log_path = f"{scratch_folder(spark, 'snapshot')}/log"
    write_initial_snapshot(
        Dataset(spark, data_dir).read("source_prior"), SALES, dumped_ms, log_path
    )
    return read_log(spark, log_path, SALES).selectExpr(
        "op",
        "ts_ms",
        "before IS NOT NULL AS has_before",
        *image_column_exprs(SALES, "after"),
    )


def snapshot_diff_capture_job(
    spark: SparkSession, data_dir: str, *, dumped_ms: int = NEW_DUMP_MS
) -> DataFrame:
    """Diff the earlier and later dumps and write the inserts, updates and deletes to a log."""
    data = Dataset(spark, data_dir)
    log_path = f"{scratch_folder(spark, 'capture')}/log"
    append_dump_changes(
        data.read("source_prior"), data.read("source_now"), SALES, dumped_ms, log_path
    )
    events = with_key_columns(read_log(spark, log_path, SALES), SALES)
    return events.selectExpr(
        "id", "op", "ts_ms", *image_column_exprs(SALES, "before", "after")
    )


def resnapshot_drifted_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    dumped_ms: int = PRIOR_DUMP_MS,
    width: int = 32,
) -> DataFrame:
    """Write a new snapshot of only the key ranges where the log and the earlier dump differ."""
    data = Dataset(spark, data_dir)
    log_path = f"{scratch_folder(spark, 'range_snapshot')}/log"
    source = data.read("source_prior")
    log = data.read("change_log")
    resnapshot_mismatched_ranges(source, log, SALES, dumped_ms, log_path, width)
    return flatten(read_log(spark, log_path, SALES), SALES).select(
        *SALES.columns, "op", "ts_ms"
    )


def route_captured_tables(
    spark: SparkSession, data_dir: str, *, include: Sequence[str] = (SOURCE_TABLE,)
) -> DataFrame:
    """Filter captured changes to the included tables and add each change's destination topic."""
    routed = route_tables(
        Dataset(spark, data_dir).read("captured_changes"), include, TOPIC_PREFIX
    )
    return routed.select("topic", "seq", "op", "ts_ms", "row_key")


def partial_image_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct rows column by column for tables whose updates log only changed columns."""
    return merge_partial_images(Dataset(spark, data_dir).read("captured_changes"))


def source_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both dumps through the topic, log, replica and serving view, then aggregate by province.

    ``changed_lines`` counts the line items last written by a captured change, not by the snapshot.
    """
    data = Dataset(spark, data_dir)
    dumps = {
        PRIOR_DUMP_MS: data.read("source_prior"),
        NEW_DUMP_MS: data.read("source_now"),
    }
    database = unique_name("chain")
    replica = replicate_dumps(
        spark,
        SALES,
        dumps,
        scratch_folder(spark, "chain"),
        topic=SALES_TOPIC,
        database=database,
    )
    date_aggs = F.min("M_DATE").alias("first_sale"), F.max("M_DATE").alias("last_sale")
    serving_view = spark.table(qualified_name(database, SALES.view)).withColumnRenamed(
        "PROVINCE", "province"
    )
    totals = serving_view.groupBy("province").agg(*line_totals("QUANTITY"), *date_aggs)
    changed_lines = F.count_if(F.col("op") != "r").alias("changed_lines")
    change_counts = replica.rows().groupBy("province").agg(changed_lines)
    return lookup_join(totals, change_counts, ["province"]).select(
        "province",
        "lines",
        "changed_lines",
        "total_quantity",
        "first_sale",
        "last_sale",
    )
