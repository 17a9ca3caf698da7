"""Replicate a change log using the merge semantics of ``rowtide.operators.strict_merge``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import LOG_ORDER, latest_per_key
from rowtide.operators.strict_merge import (
    get_strict_changes,
    compute_strict_merge_result,
)
from rowtide.sources.changelog import read_log, stream_log
from rowtide.sources.files import Location, read_folders
from rowtide.spec import TableSpec
from rowtide.streaming.runner import CONTINUOUS, MicroBatch, Pace, run_stream
from rowtide.tables.partitioned import ByBatch
from rowtide.tables.replica import Replica
from rowtide.workspace import cached


class StrictReplication:
    """Maintains a replica equivalent to one strict merge per landing batch, in ascending order.

    ``merged_batch`` is the landing batch that last wrote a row. The latest batch stays *open*
    because its files may span several triggers. For each of its keys, the job saves the pre-batch
    row and the latest change so far as state, so it can re-merge the batch without reading the log.
    Keys are replayed from the log only when files from an earlier batch arrive late.

    Events without a ``batch_id`` form one new batch per trigger, or batch 0 during a replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        log_path: str,
        table_path: str,
        *,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.log_path = log_path
        self.key = list(spec.key)
        self.columns = [*spec.columns, "op", *LOG_ORDER, "batch_id"]
        extra_columns = {"merged_batch": LongType()}
        self.replica = Replica(
            spark, spec, table_path, database=database, extra=extra_columns
        )
        self.replica.publish_serving_view()

    def start(self, checkpoint_path: str, trigger: Pace = CONTINUOUS) -> StreamingQuery:
        """Start streaming the change log files, oldest first."""
        change_log = stream_log(self.spark, self.log_path, self.spec, trigger.max_files)
        return run_stream(
            get_strict_changes(change_log, self.spec),
            self._apply,
            checkpoint_path,
            trigger,
        )

    def _apply(self, batch: MicroBatch) -> None:
        key_cols = self.key
        replica = self.replica
        batch_id_col = F.col("batch_id")
        open_batch_id, saved_state = self._open_batch()
        batch_df = batch.rows.fillna({"batch_id": (open_batch_id or 0) + 1}).select(
            *self.columns
        )
        with cached(latest_per_key(batch_df, [*key_cols, "batch_id"])) as changes:
            min_batch_id, max_batch_id = changes.agg(
                F.min(batch_id_col), F.max(batch_id_col)
            ).first()
            if min_batch_id is None:
                return
            max_batch_id = (
                max_batch_id
                if open_batch_id is None
                else max(max_batch_id, open_batch_id)
            )
            keys = changes.select(*key_cols).distinct()
            current = replica.rows_of(changes).withColumnRenamed(
                "merged_batch", "batch_id"
            )
            if open_batch_id is not None and min_batch_id < open_batch_id:
                all_changes = get_strict_changes(
                    read_log(self.spark, self.log_path, self.spec), self.spec
                )
                history = lookup_join(
                    all_changes.filter(batch_id_col <= max_batch_id),
                    keys,
                    key_cols,
                    "left_semi",
                )
            else:
                state = (
                    saved_state.join(keys, key_cols, "left_semi")
                    if min_batch_id == open_batch_id
                    else saved_state.limit(0)
                )
                is_latest = (
                    F.rank().over(
                        Window.partitionBy(*key_cols).orderBy(F.desc("merge"))
                    )
                    == 1
                )
                state = (
                    state.withColumn("newest", is_latest)
                    .filter("newest")
                    .select(*self.columns)
                )
                history = state.union(
                    self._as_inserts(current.join(state, key_cols, "left_anti"))
                )

            with cached(history.select(*self.columns).union(changes)) as merge_input:
                pending_commit = replica.write(
                    self._differing(
                        compute_strict_merge_result(merge_input, key_cols), current
                    )
                )
                self._notes(max_batch_id).write(
                    self._notes_on(merge_input, max_batch_id), pending_commit.batch_id
                )
                replica.commit(pending_commit)

    def _differing(self, merge_result: DataFrame, current: DataFrame) -> DataFrame:
        """Return the upserts and deletes in ``merge_result`` not yet reflected in ``current``."""
        join_cols = [*self.key, "batch_id", *LOG_ORDER]
        upserts = lookup_join(
            merge_result.filter("op != 'd'"),
            current.select(*join_cols),
            join_cols,
            "left_anti",
        )
        deletes = merge_result.filter("op = 'd'").join(current, self.key, "left_semi")
        return upserts.unionByName(deletes).withColumnRenamed(
            "batch_id", "merged_batch"
        )

    def _notes_on(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Build a batch's state: each key's latest change, plus its pre-batch row as an insert."""
        latest_changes = latest_per_key(
            changes.filter(F.col("batch_id") == batch_id), self.key
        )
        prior_changes = changes.filter(F.col("batch_id") < batch_id).join(
            latest_changes, self.key, "left_semi"
        )
        return latest_changes.union(
            self._as_inserts(
                compute_strict_merge_result(prior_changes, self.key).filter("op != 'd'")
            )
        )

    def _as_inserts(self, df: DataFrame) -> DataFrame:
        return df.withColumn("op", F.lit("c")).select(*self.columns)

    def _notes(self, batch_id: int) -> ByBatch:
        return ByBatch(self.spark, f"{self.replica.path}/open/{batch_id}", "merge")

    def _open_batch(self) -> tuple[int | None, DataFrame]:
        """Return the latest merged landing batch ID and the state from its committed merges."""
        schema = self.spec.row_schema.add("op", "string")
        for name in (*LOG_ORDER, "batch_id", "merge"):
            schema.add(name, "long")
        batch_paths = Location(self.spark, f"{self.replica.path}/open").matches("*")
        for batch_id in sorted(
            (int(path.rpartition("/")[2]) for path in batch_paths), reverse=True
        ):
            state_table = self._notes(batch_id)
            if merge_ids := list(
                filter(self.replica.tables.is_committed, state_table.complete())
            ):
                state_paths = [state_table.folder(merge_id) for merge_id in merge_ids]
                return batch_id, read_folders(
                    self.spark, schema, state_paths, state_table.path
                )
        return None, read_folders(self.spark, schema, [])
