"""Time travel by commit: store each batch's change set so that any version can be rebuilt."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from rowtide.operators.latest import (
    LOG_ORDER,
    get_current_rows,
    latest_per_key,
    latest_with_count,
)
from rowtide.sources.files import Location, read_folders
from rowtide.spec import TableSpec
from rowtide.tables.partitioned import ByBatch


class ChangeHistory:
    """Stores the latest change per landing batch and key in ``recording=<n>/batch_id=<batch>/``.

    Each batch is read from the latest ``recording`` partition that contains it. Versions are
    identified by a commit log with ``batch_id``, ``commit_hash`` and ``committed_at`` columns. A
    commit's snapshot is built from all batches up to and including its own; later ones are not read.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str) -> None:
        self.spark = spark
        self.spec = spec
        self.recordings = ByBatch(spark, path, "recording")
        self.schema = spec.row_schema.add("op", StringType())
        for name in (*LOG_ORDER, "events", "recording", "batch_id"):
            self.schema.add(name, LongType())

    def record(self, changes: DataFrame, *, count_events: bool = False) -> None:
        """Write the change sets of complete batches, replacing only those batches.

        With ``count_events``, the ``events`` column holds the number of distinct events per batch
        and key. Changes with a null ``batch_id`` are assigned to batch 0.
        """
        dedup_cols = ["batch_id", *self.spec.key]
        changes = changes.fillna({"batch_id": 0})
        if count_events:
            change_sets = latest_with_count(changes, dedup_cols, LOG_ORDER, "events")
        else:
            change_sets = latest_per_key(changes, dedup_cols)
        self.recordings.append(change_sets.hint("rebalance", "batch_id"), "batch_id")

    def batches(self) -> dict[int, str]:
        """Return the partition path of each batch that has changes, keyed by batch ID."""
        return {
            int(path.rpartition("=")[2]): path
            for recording_id in self.recordings.complete()
            for path in Location(
                self.spark, self.recordings.folder(recording_id)
            ).matches("batch_id=*")
        }

    def change_sets(
        self, batch_filter: Callable[[int], bool] = lambda batch_id: True
    ) -> DataFrame:
        """Return the changes of batches matching ``batch_filter`` (all batches by default)."""
        paths = [
            path for batch_id, path in self.batches().items() if batch_filter(batch_id)
        ]
        changes = read_folders(self.spark, self.schema, paths, self.recordings.path)
        return changes.drop("recording")

    def change_set(self, batch_id: int) -> DataFrame:
        """Return the changes of a single batch."""
        return self.change_sets(lambda stored_id: stored_id == batch_id)

    def at_commit(self, commit_log: DataFrame, commit: int | str) -> DataFrame:
        """Return the snapshot at a batch ID or commit hash, empty if the commit is unknown."""
        column = "commit_hash" if isinstance(commit, str) else "batch_id"
        return self._at_last(commit_log, F.col(column) == commit)

    def at_time(self, commit_log: DataFrame, timestamp: datetime) -> DataFrame:
        """Return the snapshot as of ``timestamp``, empty if that precedes the first commit."""
        return self._at_last(commit_log, F.col("committed_at") <= F.lit(timestamp))

    def _at_last(self, commit_log: DataFrame, commit_filter: Column) -> DataFrame:
        """Return live rows at the latest matching commit, with ``version`` and ``commit_hash``."""
        version, commit_hash = (
            commit_log.filter(commit_filter)
            .agg(F.max("batch_id"), F.max_by("commit_hash", "batch_id"))
            .first()
        )
        committed_changes = self.change_sets(
            lambda batch_id: version is not None and batch_id <= version
        )
        return get_current_rows(committed_changes, self.spec.key).withColumns(
            {
                "version": F.lit(version).cast("long"),
                "commit_hash": F.lit(commit_hash).cast("string"),
            }
        )
