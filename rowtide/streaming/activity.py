"""Streaming jobs that monitor change activity: rates, edit sessions and ingestion progress."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from rowtide.functions.times import HOURS, PartitionPeriod, floor_to, to_millis
from rowtide.operators.envelopes import flatten, is_valid
from rowtide.operators.latest import latest_per_key
from rowtide.operators.sessions import sessionize_spans, spans
from rowtide.sources.changelog import stream_log
from rowtide.sources.files import Location
from rowtide.spec import TableSpec
from rowtide.streaming.dedup import append_if_absent, read_matching_rows
from rowtide.streaming.runner import CONTINUOUS, DRAIN, MicroBatch, Pace, run_stream
from rowtide.tables.partitioned import TimePartitionedTable
from rowtide.workspace import cached


class ChangeRates:
    """Counts delivered events per operation in sliding event-time windows.

    There is no watermark, so late events are always counted. The state still stays small, at one
    row per window and operation. Updated counts are appended, and the highest count for each
    window and operation is the current one.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        self.spec = spec
        self.window = F.window(F.timestamp_millis("ts_ms"), length, slide)
        schema = (
            StructType().add("window_start", TimestampType()).add("op", StringType())
        )
        self.schema = _with_bigints(schema, "events", "min_ts_ms", "max_ts_ms")
        self.spark, self.path = spark, path
        Location(spark, path).make_folder()

    def start(
        self, change_log: DataFrame, checkpoint: str, trigger: Pace = CONTINUOUS
    ) -> StreamingQuery:
        """Start the query on a stream of change events."""
        counts = (
            change_log.filter(is_valid(self.spec))
            .select("op", "ts_ms")
            .groupBy(self.window, "op")
            .agg(
                F.count("*").alias("events"),
                F.min("ts_ms").alias("min_ts_ms"),
                F.max("ts_ms").alias("max_ts_ms"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return run_stream(
            counts,
            self._apply,
            checkpoint,
            trigger,
            output_mode="update",
            state_partitions=8,
        )

    def read(self) -> DataFrame:
        counts = self.spark.read.schema(self.schema).parquet(self.path)
        return latest_per_key(counts, ["window_start", "op"], ["events"])

    def _apply(self, batch: MicroBatch) -> None:
        batch.rows.select(*self.schema.names).write.mode("append").parquet(self.path)


class EditSessions:
    """Sessionizes each key's changes. A late event may extend a session or merge two.

    Distinct events and their spans, one per key and time bucket of at most ``gap``, are stored in
    time-partitioned tables. A micro-batch recomputes only the affected buckets, and spans are
    merged into sessions on read. The ``stretch`` column holds the start of the bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        gap: timedelta = timedelta(minutes=30),
        period: PartitionPeriod = HOURS,
    ) -> None:
        self.spec = spec.narrowed()
        self.gap_ms = to_millis(gap)
        # A time bucket must not exceed the session gap or cross a partition boundary.
        self.stretch_ms = math.gcd(self.gap_ms, period.ms)
        event_schema = _with_bigints(
            self.spec.row_schema.add("op", StringType()), "ts_ms", "seq", "stretch"
        )
        self.events = TimePartitionedTable(
            spark, f"{path}/events", event_schema, period
        )
        span_schema = _with_bigints(
            self.spec.row_schema, "start_ms", "end_ms", "events", "deletes"
        )
        self.spans = TimePartitionedTable(
            spark, f"{path}/spans", span_schema, period, clock="start_ms"
        )

    def start(
        self, change_log: DataFrame, checkpoint: str, trigger: Pace = CONTINUOUS
    ) -> StreamingQuery:
        """Start the query on a stream of change events."""
        events = flatten(change_log, self.spec).withColumn(
            "stretch", self._stretch("ts_ms")
        )
        return run_stream(
            events.select(*self.events.schema.names), self._apply, checkpoint, trigger
        )

    def read(self) -> DataFrame:
        all_spans = self.spans.read().withColumn("stretch", self._stretch("start_ms"))
        latest_spans = latest_per_key(
            all_spans, [*self.spec.key, "stretch"], ["events"]
        )
        return sessionize_spans(latest_spans, self.spec.key, self.gap_ms)

    def _apply(self, batch: MicroBatch) -> None:
        key_cols = self.spec.key
        with cached(batch.rows.distinct()) as events:
            append_if_absent(self.events, events, [*key_cols, "ts_ms", "seq"])
            affected_events = read_matching_rows(
                self.events, events, [*key_cols, "stretch"]
            )
            self.spans.append(spans(affected_events, key_cols, self.stretch_ms))

    def _stretch(self, column: str) -> Column:
        return floor_to(F.col(column), self.stretch_ms)


class IngestionMetrics:
    """Records the number of files and rows that each micro-batch reads from each landing batch."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str) -> None:
        self.spark = spark
        self.spec = spec
        self.path = path
        Location(spark, path).make_folder()

    def start(
        self, log_path: str, checkpoint: str, trigger: Pace = DRAIN
    ) -> StreamingQuery:
        """Stream the change log, by default stopping once all available files are processed."""
        change_log = stream_log(self.spark, log_path, self.spec, trigger.max_files)
        rows = change_log.select("batch_id", F.col("_metadata.file_path").alias("file"))
        return run_stream(rows, self._apply, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return one row per ``micro_batch`` and ``batch_id``, dropping duplicates from retries."""
        schema = "micro_batch long, batch_id long, files long, rows long"
        return self.spark.read.schema(schema).parquet(self.path).distinct()

    def per_landing_batch(self) -> DataFrame:
        """Return total files and rows read per landing batch, and the last micro-batch to read it."""
        return (
            self.read()
            .groupBy("batch_id")
            .agg(
                F.sum("files").alias("files_read"),
                F.sum("rows").alias("rows_read"),
                F.max("micro_batch").alias("last_micro_batch"),
            )
        )

    def _apply(self, batch: MicroBatch) -> None:
        counts = batch.rows.groupBy("batch_id").agg(
            F.count_distinct("file").alias("files"), F.count("*").alias("rows")
        )
        metrics = counts.withColumn("micro_batch", F.lit(batch.number).cast("long"))
        metrics.write.mode("append").parquet(self.path)


def _with_bigints(schema: StructType, *names: str) -> StructType:
    for name in names:
        schema.add(name, LongType())
    return schema
