"""Batch replication plans: end-to-end jobs and their individual steps."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from rowtide.functions.measures import total
from rowtide.jobs.maintenance import rebuild_from_log_and_topic
from rowtide.jobs.sync import Backlog, BatchSync, SyncRun, sync_once
from rowtide.operators.capture import cast_to_replica_types, filter_by_source_schema
from rowtide.operators.latest import changes_since, filter_through_batch, latest_per_key
from rowtide.sales import SALES, SALES_TOPIC, SOURCE_SCHEMA
from rowtide.sources.dataset import PRIOR_DUMP_MS, Dataset
from rowtide.tables.bookmarks import Bookmarks, get_bookmark, latest_bookmarks
from rowtide.tables.replica import Replica
from rowtide.workspace import materialize, scratch_folder, unique_name


def batch_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job once on a copy of the dataset's replica and bookmarks."""
    data = Dataset(spark, data_dir)
    folder = scratch_folder(spark, "sync")
    table_path = f"{folder}/replica"
    bookmarks_path = f"{folder}/bookmarks"
    replica = Replica(spark, SALES, table_path)
    replica.load(data.read("replica_rows"))
    Bookmarks(spark, bookmarks_path).advance_all(data.read("cdc_watermark"))

    log_path = data.path("change_log")
    database = unique_name("sync")
    run = sync_once(
        spark, SALES, log_path, table_path, bookmarks_path, database=database
    )
    bookmark = F.lit(run.bookmark_after).cast("long")
    return replica.rows().select(*SALES.columns, bookmark.alias("new_bookmark"))


def batch_sync_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: Sequence[int | None] = (96, 192, None, None),
) -> DataFrame:
    """Incrementally sync a growing log into an empty replica and return per-run metrics.

    Each entry in ``landed`` is the last batch visible to that run, or None for the full log.
    """
    changes = Dataset(spark, data_dir).changes()
    job = BatchSync.in_folder(spark, SALES, scratch_folder(spark, "schedule"))
    runs = [job.run(filter_through_batch(changes, batch_id)) for batch_id in landed]
    return _build_run_report(job, runs).select(
        "run_no",
        "bookmark_before",
        "bookmark_after",
        "upserted_ids",
        "deleted_ids",
        "live_rows",
        "total_quantity",
    )


def batch_sync_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: Sequence[int | None] = (96, 192, None),
    lookback: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Sync a growing log with a lookback window and report which run wrote each row."""
    changes = Dataset(spark, data_dir).changes()
    folder = scratch_folder(spark, "lookback")
    replica = Replica(
        spark, SALES, f"{folder}/replica", extra={"written_in_run": IntegerType()}
    )
    job = BatchSync(replica, Bookmarks(spark, f"{folder}/bookmarks"), lookback)
    for run_no, batch_id in enumerate(landed, start=1):
        job.run(
            filter_through_batch(changes, batch_id).withColumn(
                "written_in_run", F.lit(run_no)
            )
        )
    return replica.rows().select(*SALES.columns, "written_in_run")


def backfill_missed_changes(
    spark: SparkSession, data_dir: str, *, landed: Sequence[int | None] = (144, None)
) -> DataFrame:
    """Sync a growing log, then backfill and return the changes that the runs missed."""
    changes = Dataset(spark, data_dir).changes()
    job = BatchSync.in_folder(spark, SALES, scratch_folder(spark, "backfill"))
    for batch_id in landed:
        job.run(filter_through_batch(changes, batch_id))
    return job.written_by(job.backfill(changes)).select(
        *SALES.columns, "op", "ts_ms", "seq"
    )


def catch_up_in_bounded_runs(
    spark: SparkSession, data_dir: str, *, parts: int = 6
) -> DataFrame:
    """Process the backlog with a per-run quota of ``1 / parts`` of its events and report each run."""
    backlog = Backlog(Dataset(spark, data_dir).changes())
    job = BatchSync.in_folder(spark, SALES, scratch_folder(spark, "catch_up"))
    runs = list(job.catch_up(backlog, quota=max(1, math.ceil(backlog.size / parts))))
    changed_ids = F.col("upserted_ids") + F.col("deleted_ids")
    return _build_run_report(job, runs).select(
        "run_no",
        "bookmark_after",
        "events",
        changed_ids.alias("changed_ids"),
        "live_rows",
    )


def bootstrap_dump_plus_log(
    spark: SparkSession, data_dir: str, *, dumped_ms: int = PRIOR_DUMP_MS
) -> DataFrame:
    """Bootstrap a replica from the earlier dump, then apply the changes after ``dumped_ms``."""
    data = Dataset(spark, data_dir)
    job = BatchSync.in_folder(spark, SALES, scratch_folder(spark, "bootstrap"))
    job.bootstrap(cast_to_replica_types(data.read("source_prior"), SALES), dumped_ms)
    job.run(data.changes())
    origin = F.when(F.isnull("op"), "dump").otherwise("log")
    return job.replica.rows().select(*SALES.columns, origin.alias("origin"))


def rebuild_after_offset_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the replica from the landed log and all records replayed from the topic."""
    data = Dataset(spark, data_dir)
    path = f"{scratch_folder(spark, 'rebuild')}/replica"
    replica = Replica(spark, SALES, path, database=unique_name("rebuild"))
    log = data.read("change_log")
    records = data.read("topic_records")
    rebuild_from_log_and_topic(replica, log, records, SALES_TOPIC)
    return replica.rows().select(*SALES.columns, "ts_ms")


def merge_upsert_stamped(
    spark: SparkSession,
    data_dir: str,
    *,
    seen_batch: int = 192,
    now: datetime = datetime(2025, 3, 13, tzinfo=timezone.utc),
) -> DataFrame:
    """Merge batches after ``seen_batch`` into a copy of the replica, timestamping written rows.

    The dataset's replica does not track which change wrote a row, so stale events are detected by
    ranking the full log: a key is written only if its latest change is in a new batch.
    """
    data = Dataset(spark, data_dir)
    path = f"{scratch_folder(spark, 'merge')}/replica"
    replica = Replica(spark, SALES, path, extra={"action": StringType()})
    replica.load(data.read("replica_rows").withColumn("action", F.lit("kept")))

    new_changes = latest_per_key(data.changes(), SALES.key).filter(
        F.col("batch_id") > seen_batch
    )
    existing_keys = (
        replica.rows().select("id").distinct().withColumn("action", F.lit("updated"))
    )
    replica.merge(
        new_changes.join(existing_keys, "id", "left").fillna({"action": "inserted"}),
        now,
    )
    return replica.rows().select(*SALES.columns, "last_updated", "action")


def delete_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete keys from a replica copy if their latest pending change is an update or delete."""
    replica, pending = _replica_and_pending_changes(Dataset(spark, data_dir))
    replica.delete(pending.filter(F.col("op").isin("u", "d")))
    return replica.rows().select(*SALES.columns, "last_updated")


def append_new_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows to a replica copy if their latest pending change is an insert or update."""
    replica, pending = _replica_and_pending_changes(Dataset(spark, data_dir))
    replica.append(pending.filter(F.col("op").isin("c", "u")))
    return replica.rows().select(*SALES.columns, F.isnotnull("op").alias("appended"))


def advance_bookmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each table's bookmark to its latest captured change and return old and new values."""
    data = Dataset(spark, data_dir)
    old_bookmarks = latest_bookmarks(data.read("cdc_watermark")).withColumnRenamed(
        "last_ts", "old_ts"
    )
    captured = filter_by_source_schema(data.read("captured_changes"), SOURCE_SCHEMA)
    high_watermarks = captured.groupBy("table_name").agg(
        F.max("ts_ms").alias("high_water")
    )
    updates = old_bookmarks.join(high_watermarks, "table_name", "full").withColumn(
        "inserted", F.isnull("old_ts")
    )
    updates = materialize(updates.fillna(0), "bookmark_moves")

    bookmarks = Bookmarks(spark, f"{scratch_folder(spark, 'bookmarks')}/bookmarks")
    bookmarks.advance_all(
        updates.selectExpr("table_name", "greatest(old_ts, high_water) AS last_ts")
    )
    report = updates.join(bookmarks.read(), "table_name")
    return report.select("table_name", "old_ts", "high_water", "last_ts", "inserted")


def _replica_and_pending_changes(data: Dataset) -> tuple[Replica, DataFrame]:
    """Return a scratch copy of the replica and each key's latest change after the bookmark."""
    replica = Replica(
        data.spark, SALES, f"{scratch_folder(data.spark, 'copy')}/replica"
    )
    replica.load(data.read("replica_rows"))
    bookmark = get_bookmark(data.read("cdc_watermark"), SALES.name)
    return replica, latest_per_key(changes_since(data.changes(), bookmark), SALES.key)


def _build_run_report(job: BatchSync, runs: Sequence[SyncRun]) -> DataFrame:
    """Return one row per run with its write metrics and the resulting replica totals."""
    op = F.col("op")

    def summarize_run(run_no: int, run: SyncRun) -> DataFrame:
        live_rows = job.replica.rows(run.version_after).select("quantity")
        combined = (
            job.written_by(run)
            .select("op")
            .unionByName(live_rows, allowMissingColumns=True)
        )
        return combined.agg(
            F.lit(run_no).alias("run_no"),
            F.lit(run.bookmark_before).cast("long").alias("bookmark_before"),
            F.lit(run.bookmark_after).cast("long").alias("bookmark_after"),
            F.lit(run.events).cast("long").alias("events"),
            F.count_if(op != "d").alias("upserted_ids"),
            F.count_if(op == "d").alias("deleted_ids"),
            F.count_if(op.isNull()).alias("live_rows"),
            total("quantity").alias("total_quantity"),
        )

    if not runs:
        return summarize_run(0, SyncRun(0, 0, 0, 0)).limit(0)
    return reduce(
        DataFrame.union,
        [summarize_run(*indexed_run) for indexed_run in enumerate(runs, start=1)],
    )
