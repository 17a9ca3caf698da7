"""Time travel and row history."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import cutoff_ms, epoch_ms
from rowtide.jobs.capture import append_rollback_events
from rowtide.jobs.sync import sync_once
from rowtide.operators import versions
from rowtide.operators.envelopes import flatten
from rowtide.operators.latest import filter_through_batch, get_snapshot_before
from rowtide.operators.lineage import resolve_key_lineage
from rowtide.sales import SALES
from rowtide.sources.catalog import qualified_name
from rowtide.sources.changelog import append_to_log, read_log
from rowtide.sources.dataset import Dataset
from rowtide.streaming.replicate import replicate
from rowtide.streaming.runner import DRAIN
from rowtide.tables.history import ChangeHistory
from rowtide.tables.replica import Replica
from rowtide.workspace import save_output, scratch_folder, unique_name


def state_as_of_change_time(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = datetime(2025, 3, 10, 12, 0, 0, 750_000, tzinfo=timezone.utc),
    hours_ago: int = 2,
) -> DataFrame:
    """Reconstruct the source table as of ``hours_ago`` hours before ``now``, ordered by key."""
    cutoff = cutoff_ms(now, timedelta(hours=hours_ago))
    snapshot = get_snapshot_before(
        Dataset(spark, data_dir).changes(), SALES.key, cutoff
    )
    description = F.lit(f"state as of {hours_ago} hours ago")
    return snapshot.select(*SALES.columns, description.alias("description")).orderBy(
        "id"
    )


def batch_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's latest change per key to the history table and return the result."""
    change_sets = _record_history(
        Dataset(spark, data_dir), count_events=True
    ).change_sets()
    return change_sets.select(
        "batch_id", *SALES.columns, "op", "ts_ms", "seq", "events"
    )


def replica_at_commit(
    spark: SparkSession, data_dir: str, *, commit: int | str = 72
) -> DataFrame:
    """Read the replica as of a commit (batch id or hash), with the batch that wrote each row."""
    data = Dataset(spark, data_dir)
    snapshot = _record_history(data).at_commit(data.read("commit_log"), commit)
    return snapshot.select(
        *SALES.columns, F.col("batch_id").alias("written_batch"), "commit_hash"
    )


def replica_at_timestamp(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = datetime(2025, 3, 6, 14, 50, tzinfo=timezone.utc),
) -> DataFrame:
    """Read the replica as of a timestamp, excluding changes that were committed later."""
    data = Dataset(spark, data_dir)
    snapshot = _record_history(data).at_time(data.read("commit_log"), moment)
    return snapshot.select(*SALES.columns, "version")


def replica_before_last_merge(
    spark: SparkSession, data_dir: str, *, first_merge_sees: int = 240
) -> DataFrame:
    """Merge the log into a replica in two steps, then read the version from the first merge.

    The read does not need the log: the replica's own change table retains every committed version.
    """
    changes = Dataset(spark, data_dir).changes()
    replica = Replica(spark, SALES, f"{scratch_folder(spark, 'versions')}/replica")
    replica.merge(filter_through_batch(changes, first_merge_sees))
    first_version = replica.version
    replica.merge(changes.filter(F.col("batch_id") > first_merge_sees))
    return replica.rows(first_version).select(*SALES.columns)


def sql_time_travel_job(
    spark: SparkSession,
    data_dir: str,
    *,
    landed: Sequence[int | None] = (96, 192, None),
) -> DataFrame:
    """Run the streaming and batch jobs incrementally, then query their versions in SQL.

    Each run processes the log through the next batch id in ``landed`` (the whole log if None). Its
    version is read from the job's ``customers_versions`` view twice: by commit hash and commit time.
    """
    pending_events = Dataset(spark, data_dir).read("change_log")
    scratch_dir = scratch_folder(spark, "travel")
    databases = {job: unique_name(job) for job in ("stream", "batch")}
    versions_by_run = {}
    for run_no, batch_id in enumerate(landed, start=1):
        append_to_log(
            filter_through_batch(pending_events, batch_id), f"{scratch_dir}/log"
        )
        pending_events = pending_events.filter(F.col("batch_id") > F.lit(batch_id))
        for job, database in databases.items():
            paths = (
                f"{scratch_dir}/log",
                f"{scratch_dir}/{job}/replica",
                f"{scratch_dir}/{job}/progress",
            )
            if job == "stream":
                replicate(spark, SALES, *paths, database=database, pace=DRAIN)
            else:
                sync_once(spark, SALES, *paths, database=database)
            replica = Replica.open(spark, paths[1], database=database)
            if replica.version == versions_by_run.get((job, run_no - 1), 0):
                replica.name_version()
            versions_by_run[job, run_no] = replica.version

    snapshots = [
        snapshot.select(F.lit(job).alias("job"), F.lit(run_no).alias("run_no"), "*")
        for (job, run_no), version in versions_by_run.items()
        for snapshot in _read_version_via_sql(spark, databases[job], version)
    ]
    return reduce(DataFrame.union, snapshots)


def two_clock_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    moment: datetime = datetime(2025, 3, 5, 13, 55, tzinfo=timezone.utc),
) -> DataFrame:
    """Find keys that differ between the commit-time and event-time snapshots at ``moment``."""
    data = Dataset(spark, data_dir)
    commit_log = data.read("commit_log")
    return versions.diff_source_and_replica_at(
        data.changes(), SALES.key, commit_log, epoch_ms(moment)
    )


def commit_size_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's live row count and total quantity at every commit."""
    data = Dataset(spark, data_dir)
    return versions.size_timeline(
        data.changes(), SALES.key, data.read("commit_log"), "quantity"
    )


def net_changes_between_commits(
    spark: SparkSession, data_dir: str, *, old_batch: int = 96, new_batch: int = 240
) -> DataFrame:
    """Return net inserts, updates and deletes between two versions for downstream consumers."""
    net_changes = versions.net_changes(
        Dataset(spark, data_dir).changes(), SALES, old_batch, new_batch
    )
    return net_changes.withColumn("row", F.coalesce("new", "old")).select(
        "change_type", "row.*", F.col("old.quantity").alias("old_quantity")
    )


def rollback_to_commit(
    spark: SparkSession, data_dir: str, *, batch_id: int = 243
) -> DataFrame:
    """Write compensating events for batches after ``batch_id``, e.g. to undo a bad bulk update."""
    log_path = f"{scratch_folder(spark, 'rollback')}/log"
    append_rollback_events(
        Dataset(spark, data_dir).read("change_log"), SALES, batch_id, log_path
    )
    return flatten(read_log(spark, log_path, SALES), SALES).select(
        *SALES.columns, "op", "ts_ms"
    )


def row_version_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every version of every sale line with its validity interval (SCD Type 2)."""
    intervals = versions.version_intervals(
        Dataset(spark, data_dir).changes(), SALES.key
    )
    history = intervals.filter(F.col("op") != "d").select(
        *SALES.columns,
        F.col("ts_ms").alias("valid_from_ms"),
        "valid_to_ms",
        F.isnull("valid_to_ms").alias("is_current"),
    )
    return save_output(history, output, "row_versions")


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each update, with their old and new values."""
    column_changes = versions.column_changes(
        Dataset(spark, data_dir).read("change_log"), SALES
    )
    return column_changes.select(
        "seq", "column_name", "id", "ts_ms", "old_value", "new_value"
    )


def deleted_rows_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the last known values of currently deleted sale lines."""
    deleted_rows = versions.get_deleted_rows(
        Dataset(spark, data_dir).changes(), SALES.key
    )
    return deleted_rows.select(*SALES.columns, "deleted_ms", "first_seen_ms")


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace sale lines through any number of primary key changes to their current key."""
    return resolve_key_lineage(Dataset(spark, data_dir).read("change_log"), SALES)


def _record_history(data: Dataset, count_events: bool = False) -> ChangeHistory:
    history = ChangeHistory(
        data.spark, SALES, f"{scratch_folder(data.spark, 'history')}/changes"
    )
    history.record(data.changes(), count_events=count_events)
    return history


def _read_version_via_sql(
    spark: SparkSession, database: str, version: int
) -> Iterator[DataFrame]:
    """Yield a replica version queried through SQL, first by commit hash, then by commit time."""
    commits = spark.table(qualified_name(database, f"{SALES.name}_commits"))
    commit = commits.filter(F.col("batch_id") == version)
    commit_hash, committed_at_ms = commit.select(
        "commit_hash", F.unix_millis("committed_at")
    ).first()
    timestamp_sql = f"timestamp_millis({committed_at_ms})"
    for read_by, condition in [
        ("name", f"commit_hash = '{commit_hash}'"),
        (
            "time",
            f"committed_at <= {timestamp_sql} AND {timestamp_sql} < superseded_at",
        ),
    ]:
        yield spark.sql(
            f"SELECT '{read_by}' AS read_by, id, ts_ms, invoice_id, province, quantity, "
            f"commit_hash, committed_at FROM {qualified_name(database, f'{SALES.name}_versions')} "
            f"WHERE {condition}"
        )
