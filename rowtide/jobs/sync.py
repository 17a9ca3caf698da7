"""Incremental batch replication: each run applies changes after a bookmark, then advances it."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.measures import total
from rowtide.functions.times import to_millis
from rowtide.operators.envelopes import flatten
from rowtide.operators.latest import changes_since, latest_per_key
from rowtide.operators.ordered import SlicedWindow, sum_before
from rowtide.sources.changelog import read_log
from rowtide.spec import TableSpec
from rowtide.tables.bookmarks import Bookmarks
from rowtide.tables.replica import Replica
from rowtide.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncRun:
    """The bookmark and replica version before and after a sync run.

    ``events`` is the number of distinct events processed. It is only set for backlog runs.
    """

    bookmark_before: int
    bookmark_after: int
    version_before: int
    version_after: int
    events: int | None = None


@dataclass(frozen=True)
class BatchSync:
    """Syncs a replica in incremental runs that depend only on persisted state.

    Each run commits its rows before its bookmark. If it fails between the two commits, the next
    run reapplies the same changes idempotently.

    Attributes:
        lookback: How far before the bookmark to scan for late-arriving changes. Incremental runs
            permanently skip changes that arrive further behind the bookmark than this.
    """

    replica: Replica
    bookmarks: Bookmarks
    lookback: timedelta = timedelta(0)

    @classmethod
    def in_folder(cls, spark: SparkSession, spec: TableSpec, folder: str) -> BatchSync:
        """Build a job with its replica and bookmarks under ``folder``, creating them if missing."""
        replica = Replica(spark, spec, f"{folder}/replica")
        return cls(replica, Bookmarks(spark, f"{folder}/bookmarks"))

    def bootstrap(self, snapshot_df: DataFrame, as_of_ms: int) -> None:
        """Load an initial snapshot that reflects every change up to and including ``as_of_ms``."""
        self.replica.load(snapshot_df, as_of_ms)
        self.bookmarks.advance(self.replica.spec.name, as_of_ms)

    def run(self, changes_df: DataFrame) -> SyncRun:
        """Apply pending changes from the flattened ``changes_df``. No-op if none are pending."""
        return self._run_from(changes_df, self._bookmark())

    def run_on_log(self, log_path: str) -> SyncRun:
        """Sync from a landed change log, reading only the part that may hold pending changes."""
        bookmark = self._bookmark()
        spec = self.replica.spec
        log_df = read_log(
            self.replica.spark, log_path, spec, bookmark - to_millis(self.lookback)
        )
        return self._run_from(flatten(log_df, spec), bookmark)

    def catch_up(self, backlog: Backlog, quota: int) -> Iterator[SyncRun]:
        """Process a backlog in batches of about ``quota`` events, one run per iteration.

        It is safe to stop after any run: a later call resumes from the stored bookmark.
        """
        bookmark = self._bookmark()
        for until_ms, event_count in backlog.cuts(bookmark, quota):
            yield replace(
                self._run_until(backlog.changes, bookmark, until_ms), events=event_count
            )
            bookmark = until_ms

    def backfill(self, changes_df: DataFrame) -> SyncRun:
        """Merge late-arriving changes up to the bookmark if they are still the latest per key.

        Previously applied changes have no effect, and the bookmark is not advanced.
        """
        bookmark = self._bookmark()
        version = self.replica.version
        self.replica.merge(changes_df.filter(F.col("ts_ms") <= bookmark))
        return SyncRun(bookmark, bookmark, version, self.replica.version)

    def written_by(self, run: SyncRun) -> DataFrame:
        """Return the changes a run wrote to the replica, one per key, including deletes."""
        has_commit = run.version_after > run.version_before
        return self.replica.tables.batch(run.version_after if has_commit else 0)

    def _bookmark(self) -> int:
        return self.bookmarks.get(self.replica.spec.name)

    def _pending(self, changes_df: DataFrame, bookmark: int) -> DataFrame:
        return changes_since(changes_df, bookmark - to_millis(self.lookback))

    def _run_from(self, changes_df: DataFrame, bookmark: int) -> SyncRun:
        max_ts_ms = self._pending(changes_df, bookmark).agg(F.max("ts_ms")).first()[0]
        return self._run_until(changes_df, bookmark, max_ts_ms)

    def _run_until(
        self, changes_df: DataFrame, bookmark: int, until_ms: int | None
    ) -> SyncRun:
        replica, spec = self.replica, self.replica.spec
        version = replica.version
        if until_ms is None:
            logger.info("%s: nothing above bookmark %d", spec.name, bookmark)
            return SyncRun(bookmark, bookmark, version, version)

        batch_df = self._pending(changes_df, bookmark).filter(
            F.col("ts_ms") <= until_ms
        )
        # A failed run, repair or rebuild can leave rows newer than the bookmark. If there are none,
        # all changes after the bookmark supersede stored rows, so no replica lookup is needed.
        if self.lookback or not changes_since(replica.stored(), bookmark).isEmpty():
            replica.merge(batch_df)
        else:
            replica.apply(latest_per_key(batch_df, spec.key, replica.order))
        if until_ms > bookmark:
            self.bookmarks.advance(spec.name, until_ms)
        run = SyncRun(bookmark, max(bookmark, until_ms), version, replica.version)
        logger.info("%s: %s", spec.name, run)
        return run


class Backlog:
    """Flattened changes with a cumulative event count by timestamp, used to size batches.

    ``size`` is the number of distinct events.
    """

    def __init__(self, changes_df: DataFrame) -> None:
        self.changes = changes_df
        counts_df = changes_df.groupBy("ts_ms").agg(
            F.count_distinct("seq").alias("events")
        )
        cumulative_df = SlicedWindow.fit(changes_df, [], ["ts_ms"]).annotate(
            counts_df, earlier=sum_before(F.col("events"))
        )
        self.events_per_ms = materialize(cumulative_df, "backlog")
        self.size = self.events_per_ms.agg(total("events")).first()[0]

    def cuts(self, bookmark: int, quota: int) -> Iterator[tuple[int, int]]:
        """Yield the end timestamp and event count of each batch after ``bookmark``.

        A batch ends at the first timestamp that reaches ``quota`` events, so ties are never split.
        """
        if quota < 1:
            raise ValueError("the quota must be at least one event")
        offset = (
            changes_since(self.events_per_ms, bookmark).agg(F.min("earlier")).first()[0]
        )
        while offset is not None and offset < self.size:
            batch_df = self.events_per_ms.filter(
                F.col("earlier").between(offset, offset + quota - 1)
            )
            until_ms, event_count = batch_df.agg(
                F.max("ts_ms"), F.sum("events")
            ).first()
            yield until_ms, event_count
            offset += event_count


def sync_once(
    spark: SparkSession,
    spec: TableSpec,
    log_path: str,
    table_path: str,
    bookmarks_path: str,
    *,
    database: str,
    lookback: timedelta = timedelta(0),
) -> SyncRun:
    """Run one scheduled sync, creating the database, tables and serving view if missing."""
    replica = Replica(spark, spec, table_path, database=database)
    job = BatchSync(replica, Bookmarks(spark, bookmarks_path), lookback)
    run = job.run_on_log(log_path)
    replica.publish_serving_view(replace=False)
    return run
