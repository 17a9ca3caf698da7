"""Reconcile a topic with the landed change log while streaming both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from rowtide.functions.times import HOURS, PartitionPeriod
from rowtide.operators.envelopes import flatten
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import latest_per_key
from rowtide.sources.topic import parse_topic_events
from rowtide.spec import TableSpec
from rowtide.streaming.dedup import append_if_absent, read_matching_rows
from rowtide.streaming.runner import CONTINUOUS, MicroBatch, Pace, run_stream
from rowtide.tables.partitioned import TimePartitionedTable
from rowtide.workspace import cached

_RECORD_KEY = ["partition_no", "offset_no"]


class LandingAudit:
    """Tracks each valid topic record's ``landed_copies`` in the log and their ``first_batch``.

    A stream-stream outer join would require a watermark, drop late data and delay unmatched
    records until the watermark passes. Instead, both sides are stored partitioned by event time,
    and a record's count is recomputed whenever a matching event arrives on either side. Counts
    never decrease, so the highest stored count is the current one and retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        topic: str,
        path: str,
        period: PartitionPeriod = HOURS,
    ) -> None:
        self.spec = spec.narrowed()
        self.topic = topic
        self.match = [*spec.key, "op", "ts_ms"]
        self.landed = TimePartitionedTable(
            spark, f"{path}/landed", self._schema("seq", "batch_id"), period
        )
        audit_schema = self._schema(*_RECORD_KEY, "landed_copies", "first_batch")
        self.counts = TimePartitionedTable(spark, f"{path}/audit", audit_schema, period)

    def start(
        self,
        records: DataFrame,
        change_log: DataFrame,
        checkpoint: str,
        trigger: Pace = CONTINUOUS,
    ) -> StreamingQuery:
        """Start the query on the union of a topic record stream and a change log stream."""
        topic_events = flatten(
            parse_topic_events(records, self.topic, self.spec), self.spec
        )
        events = topic_events.unionByName(
            flatten(change_log, self.spec), allowMissingColumns=True
        )
        return run_stream(events, self._apply, checkpoint, trigger)

    def read(self) -> DataFrame:
        latest_counts = latest_per_key(
            self.counts.read(), _RECORD_KEY, ["landed_copies"]
        )
        return latest_counts.select(
            *_RECORD_KEY, *self.match, "landed_copies", "first_batch"
        )

    def _apply(self, batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as events:
            log_events = events.filter(F.isnull("offset_no"))
            append_if_absent(self.landed, log_events, [*self.match, "seq"])

            topic_events = events.filter(F.isnotnull("offset_no")).select(
                *_RECORD_KEY, *self.match
            )
            late_matches = read_matching_rows(
                self.counts, log_events, self.match
            ).select(*topic_events.columns)
            landed_counts = (
                read_matching_rows(self.landed, events, self.match)
                .groupBy(*self.match)
                .agg(
                    F.count("*").alias("landed_copies"),
                    F.min("batch_id").alias("first_batch"),
                )
            )
            audit_rows = lookup_join(
                topic_events.union(late_matches).distinct(),
                landed_counts,
                self.match,
                "left",
            )
            self.counts.append(audit_rows.fillna({"landed_copies": 0}))

    def _schema(self, *bigint_cols: str) -> StructType:
        schema = self.spec.row_schema.add("op", StringType())
        for name in ("ts_ms", *bigint_cols):
            schema.add(name, LongType())
        return schema
