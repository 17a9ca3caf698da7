"""Dashboard aggregates maintained incrementally from the change stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from rowtide.functions.measures import total
from rowtide.operators.envelopes import flatten
from rowtide.spec import TableSpec
from rowtide.streaming.runner import CONTINUOUS, MicroBatch, Pace, run_stream
from rowtide.tables.partitioned import ByBatch
from rowtide.tables.replica import Replica


class RunningTotals:
    """Maintains the count (``lines``) and sum (``total_<measure>``) of live rows per group.

    Events can be missing or late, so before images do not reliably show what was aggregated.
    Instead, a narrow replica stores each key's contribution, which is retracted before the new
    value is added. Each replica batch has its own totals partition, written before the batch is
    committed, so both become visible atomically and retries never double-count.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        groups: Sequence[str],
        measure: str,
    ) -> None:
        self.spec = spec.narrowed(*groups, measure)
        self.groups = list(groups)
        self.measure = measure
        self.sums = ["lines", f"total_{measure}"]
        self.schema = StructType([spec.row_schema[name] for name in groups])
        for name in self.sums:
            self.schema.add(name, LongType())
        self.totals = ByBatch(spark, f"{path}/totals")
        self.counted = Replica(spark, self.spec, f"{path}/counted")

    def start(
        self, change_log: DataFrame, checkpoint_path: str, trigger: Pace = CONTINUOUS
    ) -> StreamingQuery:
        """Start updating the totals from a stream of change events."""
        return run_stream(
            flatten(change_log, self.spec), self._apply, checkpoint_path, trigger
        )

    def read(self) -> DataFrame:
        version = self.counted.version
        return self.totals.read(self.schema, [version] if version else [])

    def _apply(self, batch: MicroBatch) -> None:
        with self.counted.newer_changes(batch.rows) as newer_changes:
            pending_commit = self.counted.write(newer_changes)
        change_set = self.counted.tables.batch(pending_commit.batch_id)
        if not change_set.isEmpty():
            self.totals.write(self._totals_after(change_set), pending_commit.batch_id)
            self.counted.commit(pending_commit)

    def _totals_after(self, change_set: DataFrame) -> DataFrame:
        upserts = change_set.filter(F.col("op") != "d")
        retractions = self.counted.rows_of(change_set)
        return (
            self._contributions(upserts, 1)
            .unionByName(self._contributions(retractions, -1))
            .unionByName(self.read())
            .groupBy(*self.groups)
            .agg(*[total(name).alias(name) for name in self.sums])
            .filter(F.col("lines") > 0)
        )

    def _contributions(self, df: DataFrame, sign: int) -> DataFrame:
        deltas = df.select(*self.groups, F.lit(sign), F.col(self.measure) * sign)
        return deltas.toDF(*self.groups, *self.sums)
