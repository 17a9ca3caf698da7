"""Row version history (SCD Type 2) maintained from the change stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.conversions import passthrough_type
from rowtide.functions.times import HOURS, PartitionPeriod
from rowtide.operators.envelopes import flatten
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import LOG_ORDER
from rowtide.operators.versions import version_intervals
from rowtide.spec import TableSpec
from rowtide.streaming.runner import CONTINUOUS, MicroBatch, Pace, run_stream
from rowtide.tables.partitioned import TimePartitionedTable
from rowtide.tables.replica import Replica
from rowtide.workspace import cached


class VersionHistory:
    """Stores every version of the spec's columns, as raw log values, with its validity interval.

    Open versions are stored in a replica and closed versions are partitioned by end time, so a
    micro-batch skips versions that ended before its earliest change. A late event re-appends the
    version it shortens. Reads deduplicate by keeping the earliest end time, so arrival order and
    retries do not affect the result. Deletes are stored but filtered out on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        period: PartitionPeriod = HOURS,
    ) -> None:
        raw_columns = {
            name: passthrough_type(column_type.log)
            for name, column_type in spec.columns.items()
        }
        self.spec = replace(spec, columns=raw_columns)
        self.columns = [*spec.columns, "op", *LOG_ORDER]
        self.open = Replica(spark, self.spec, f"{path}/open")
        schema = self.spec.row_schema.add("op", "string").add("closed_by", "string")
        for name in (*LOG_ORDER, "valid_to_ms", "closing_seq"):
            schema.add(name, "long")
        self.closed = TimePartitionedTable(
            spark, f"{path}/closed", schema, period, clock="valid_to_ms"
        )

    def start(
        self, change_log: DataFrame, checkpoint_path: str, trigger: Pace = CONTINUOUS
    ) -> StreamingQuery:
        """Start updating the history from a stream of change events."""
        changes = flatten(change_log, self.spec).select(*self.columns)
        return run_stream(changes, self._apply, checkpoint_path, trigger)

    def read(self) -> DataFrame:
        """Return all versions, each valid over the interval ``[valid_from_ms, valid_to_ms)``."""
        versions = self.closed.read().unionByName(
            self.open.stored().select(*self.columns), True
        )
        version_end = F.struct("valid_to_ms", F.bitwise_not("closing_seq"), "closed_by")
        return (
            versions.groupBy(*self.spec.key, F.col("ts_ms").alias("valid_from_ms"))
            .agg(
                F.max(F.struct("seq", "op", *self.spec.payload)).alias("_row"),
                F.min(F.when(F.isnotnull("valid_to_ms"), version_end)).alias("_end"),
            )
            .select(
                *self.spec.key,
                "valid_from_ms",
                "_row.*",
                "_end.valid_to_ms",
                "_end.closed_by",
            )
            .filter(F.col("op") != "d")
        )

    def _apply(self, batch: MicroBatch) -> None:
        key_cols = list(self.spec.key)
        with cached(batch.rows) as changes:
            if (min_ts_ms := changes.agg(F.min("ts_ms")).first()[0]) is None:
                return
            min_ts_per_key = changes.groupBy(*key_cols).agg(
                F.min("ts_ms").alias("earliest_ms")
            )
            closed_versions = lookup_join(
                self.closed.read(min_ts_ms), min_ts_per_key, key_cols
            )
            affected_versions = closed_versions.filter(
                "valid_to_ms >= earliest_ms"
            ).select(*self.columns)
            open_versions = self.open.stored_for(changes).select(*self.columns)
            with cached(
                changes.union(affected_versions).union(open_versions)
            ) as combined:
                self.closed.append(
                    version_intervals(combined, key_cols).dropna(subset="valid_to_ms")
                )
            self.open.merge(changes)
