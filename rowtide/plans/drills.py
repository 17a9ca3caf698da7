"""Recovery drills: rehearse failures and concurrent reads on a real log, in scratch space."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from rowtide.functions.measures import line_totals, total
from rowtide.jobs.maintenance import publish
from rowtide.jobs.sync import BatchSync
from rowtide.operators.envelopes import flatten
from rowtide.operators.latest import LOG_ORDER, filter_through_batch
from rowtide.operators.versions import size_timeline
from rowtide.sales import SALES
from rowtide.sources.changelog import append_to_log, stream_log
from rowtide.sources.dataset import Dataset
from rowtide.streaming.replicate import merge_stream
from rowtide.streaming.runner import DRAIN
from rowtide.tables.bookmarks import Bookmarks
from rowtide.tables.history import ChangeHistory
from rowtide.tables.partitioned import ByBatch
from rowtide.tables.replica import Replica
from rowtide.tables.replica_tables import Commit
from rowtide.workspace import materialize, scratch_folder, unique_name


class PlannedFailure(RuntimeError):
    """The failure that a drill brings about on purpose."""


class _FailOnCommitReplica(Replica):
    def commit(self, written: Commit) -> None:
        raise PlannedFailure("the files are written but not committed")


class _FailOnAdvanceBookmarks(Bookmarks):
    def advance(self, table: str, last_ts: int) -> None:
        raise PlannedFailure("the replica is written but the bookmark is not")


class _ReplicaThatStopsTheStream(Replica):
    def merge(self, changes: DataFrame, now: datetime | None = None) -> None:
        super().merge(changes, now)
        raise PlannedFailure("the micro-batch is merged but not recorded as done")


def batch_sync_crash_retry(
    spark: SparkSession, data_dir: str, *, first_run_sees: int = 144
) -> DataFrame:
    """Fail two batch runs between their writes, retry each, and show the replica they leave.

    The first fails before its rows are committed and the second before its bookmark is. Each
    attempt opens the tables afresh, as a new process would.
    """
    changes = Dataset(spark, data_dir).changes()
    folder = scratch_folder(spark, "crash_drill")

    def open_job() -> BatchSync:
        return BatchSync.in_folder(spark, SALES, folder)

    early = filter_through_batch(changes, first_run_sees)
    doomed = open_job()
    broken = _FailOnCommitReplica(spark, SALES, doomed.replica.path)
    with suppress(PlannedFailure):
        BatchSync(broken, doomed.bookmarks).run(early)
    open_job().run(early)

    doomed = open_job()
    stuck = _FailOnAdvanceBookmarks(spark, doomed.bookmarks.path)
    with suppress(PlannedFailure):
        BatchSync(doomed.replica, stuck).run(changes)
    retry = open_job()
    retry.run(changes)
    return retry.replica.rows().select(*SALES.columns, "ts_ms")


def stream_restart_resume(
    spark: SparkSession, data_dir: str, *, first_run_sees: int = 144
) -> DataFrame:
    """Stop the stream between a merge and its checkpoint, restart it twice, show the replica.

    The second run repeats the interrupted micro-batch, without effect, and then takes the files
    that have landed since. The third finds nothing new. ``written_in_run`` shows who wrote what.
    """
    log = Dataset(spark, data_dir).read("change_log")
    folder = scratch_folder(spark, "restart_drill")
    log_path = f"{folder}/log"

    def run(run_no: int, kind: type[Replica] = Replica) -> Replica:
        replica = kind(
            spark, SALES, f"{folder}/replica", extra={"written_in_run": IntegerType()}
        )
        changes = flatten(stream_log(spark, log_path, SALES, max_files=None), SALES)
        labelled = changes.withColumn("written_in_run", F.lit(run_no))
        merge_stream(labelled, replica, f"{folder}/checkpoint", DRAIN)
        return replica

    append_to_log(filter_through_batch(log, first_run_sees), log_path)
    try:
        run(1, _ReplicaThatStopsTheStream)
    except StreamingQueryException as error:
        if PlannedFailure.__name__ not in str(error):
            raise
    append_to_log(log.filter(F.col("batch_id") > first_run_sees), log_path)
    run(2)
    return run(3).rows().select(*SALES.columns, "written_in_run")


def republish_view_job(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run_sees: int = 144,
    output: str | None = None,
) -> DataFrame:
    """Let a writer end with an uncommitted batch, then serve the view from a new session.

    The writer merges the committed part of the log in two runs and only writes the rest. The new
    session is told nothing but the replica's folder.
    """
    data = Dataset(spark, data_dir)
    path = output or f"{scratch_folder(spark, 'republish')}/replica"
    changes = data.changes()
    last_commit = data.read("commit_log").agg(F.max("batch_id")).first()[0]
    is_committed = F.coalesce(F.col("batch_id") <= F.lit(last_commit), F.lit(False))
    is_early = F.col("batch_id") <= first_run_sees

    writer = Replica(spark, SALES, path)
    writer.merge(changes.filter(is_committed & is_early))
    writer.merge(changes.filter(is_committed & ~is_early))
    with writer.newer_changes(changes.filter(~is_committed)) as change_set:
        writer.write(change_set)

    later = spark.newSession()
    return later.table(publish(later, path, unique_name("republish")))


def concurrent_read_consistency(
    spark: SparkSession, data_dir: str, *, merges: int | None = 6
) -> DataFrame:
    """Check the totals of every commit, and refresh a dashboard without pause during merges.

    Each commit gives one row with the totals of its version in the stored history and those that
    the log says it should have.

    The committed log is also merged in ``merges`` even steps, or commit by commit for None, while
    the serving view is read. A commit that ends a step shows the totals served after it, which must
    agree with both, and ``torn_reads``: the refreshes during its merge that saw neither the old nor
    the new version's totals. The view never stands at the other commits, so theirs is null.
    """
    data = Dataset(spark, data_dir)
    folder = scratch_folder(spark, "read_drill")
    changes = data.changes()
    commit_log = data.read("commit_log")
    replica = Replica(
        spark, SALES, f"{folder}/replica", database=unique_name("read_drill")
    )
    view = replica.publish_serving_view()
    refreshes = ByBatch(spark, f"{folder}/dashboard", "refresh")

    def refresh(step: int, settled: bool) -> None:
        totals = spark.table(view).agg(*line_totals("QUANTITY"))
        refreshes.append(
            totals.withColumns({"step": F.lit(step), "settled": F.lit(settled)})
        )

    steps = merges or max(1, commit_log.count())
    commits = materialize(_expected_commits(changes, commit_log, steps), "commits")
    step_ends = commits.dropna(subset="step")
    pending = changes
    with ThreadPoolExecutor(max_workers=1) as writer:
        for step, batch_id in (
            step_ends.select("step", "batch_id").orderBy("step").take(steps)
        ):
            merge = inheritable_thread_target(spark)(replica.merge)
            merging = writer.submit(merge, filter_through_batch(pending, batch_id))
            while not merging.done():
                refresh(step, settled=False)
            merging.result()
            refresh(step, settled=True)
            pending = changes.filter(F.col("batch_id") > batch_id)

    schema = StructType.fromDDL(
        "lines long, total_quantity long, step int, settled boolean"
    )
    served = _served_totals(refreshes.read(schema, refreshes.complete()), step_ends)
    history = ChangeHistory(spark, SALES, f"{folder}/history")
    history.record(changes)
    return _build_consistency_report(
        commits, _stored_totals(history, commit_log), served
    )


def _build_consistency_report(
    commits: DataFrame, stored: DataFrame, served: DataFrame
) -> DataFrame:
    shown = F.coalesce("served", "stored")
    expected = F.array("expected_lines", "expected_quantity")
    agree = (F.col("stored") == expected) & (shown == expected)
    return (
        commits.join(stored, "batch_id")
        .join(served, "step", "left")
        .select(
            "batch_id",
            "commit_hash",
            shown[0].alias("lines"),
            shown[1].alias("total_quantity"),
            "expected_lines",
            "expected_quantity",
            "torn_reads",
            (agree & (F.zeroifnull("torn_reads") == 0)).alias("consistent"),
        )
    )


def _served_totals(refreshes: DataFrame, step_ends: DataFrame) -> DataFrame:
    """Per step, the totals ``served`` after it and its ``torn_reads``."""
    served = F.array("lines", "total_quantity")
    new = F.array("expected_lines", "expected_quantity")
    before = step_ends.select((F.col("step") + 1).alias("step"), new.alias("old"))
    old = F.coalesce("old", F.array(F.lit(0), F.lit(0)))
    torn = (
        refreshes.join(step_ends, "step").join(before, "step", "left").groupBy("step")
    )
    torn = torn.agg(F.count_if((served != new) & (served != old)).alias("torn_reads"))
    return (
        refreshes.filter("settled")
        .select("step", served.alias("served"))
        .join(torn, "step")
    )


def _stored_totals(history: ChangeHistory, commit_log: DataFrame) -> DataFrame:
    """The totals ``stored`` as of each batch, by another route than ``size_timeline`` takes.

    A stored row counts from its batch until the first batch with a newer change of its key.
    """
    newest_first = Window.partitionBy(*SALES.key).orderBy(*map(F.desc, LOG_ORDER))
    until = F.min("batch_id").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        history.change_sets()
        .withColumn("until", until)
        .filter("op != 'd' AND (until IS NULL OR until > batch_id)")
    )
    begun = spans.selectExpr("batch_id", "1 AS lines", "quantity")
    ended = spans.dropna(subset="until").selectExpr("until", "-1", "-quantity")
    batches = (
        begun.union(ended)
        .unionByName(commit_log.select("batch_id"), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(total("lines").alias("lines"), total("quantity").alias("quantity"))
    )
    # This window sees one row per batch.
    so_far = [
        F.sum(name).over(Window.orderBy("batch_id")) for name in ("lines", "quantity")
    ]
    return batches.select("batch_id", F.array(so_far).alias("stored"))


def _expected_commits(
    changes: DataFrame, commit_log: DataFrame, steps: int
) -> DataFrame:
    """Every commit with its version's totals, and the ``step`` of ``steps`` it ends, if any."""
    # These windows see one row per commit.
    in_order = Window.orderBy("batch_id", "commit_hash")
    ends_step = ~F.lead("step").over(in_order).eqNullSafe(F.col("step"))
    numbered = commit_log.withColumn("step", F.ntile(steps).over(in_order)).select(
        "batch_id", "commit_hash", F.when(ends_step, F.col("step")).alias("step")
    )
    timeline = size_timeline(changes, SALES.key, commit_log, "quantity")
    expected = {"live_rows": "expected_lines", "total_quantity": "expected_quantity"}
    return numbered.join(timeline.withColumnsRenamed(expected), "batch_id")
