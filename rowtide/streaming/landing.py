"""Ingest a topic into a change log with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from rowtide.functions.times import HOURS, PartitionPeriod
from rowtide.sources.changelog import (
    claim_batch_id,
    get_log_high_water_mark,
    record_position,
)
from rowtide.sources.files import Location, read_folders
from rowtide.sources.topic import (
    RECORD_ID_COLUMNS,
    RECORD_SCHEMA,
    is_decodable,
    value_fields,
)
from rowtide.spec import TableSpec
from rowtide.streaming.runner import MicroBatch, Pace, run_stream
from rowtide.tables.partitioned import ByBatch
from rowtide.workspace import cached

# An output file is closed at this many records, or when its micro-batch ends.
RECORDS_PER_FILE = 1000
EVERY_MINUTE = Pace(interval="60 seconds")

_PARTITION = ["topic", "partition_no"]
_MARK_SCHEMA = (
    StructType()
    .add("topic", StringType())
    .add("partition_no", LongType())
    .add("mark", LongType())
)


class TopicLanding:
    """Writes a topic's events to ``<log_path>/topic=.../partition_no=.../<period>=.../``.

    The period is that of the change time, so readers with a bookmark skip the old folders. An
    event's ``seq`` is made of its partition and offset, and each micro-batch lands as the log's
    next batch. Tombstones are ignored, and values that cannot be decoded are set aside under
    ``<state_path>/undecodable``.

    The only state is a high-water mark per partition, raised *before* records are written.
    Records above the mark are certainly new. Those at or below it, which come from a retry or
    a redelivery, are checked against the folders of their own periods. So nothing lands twice,
    however late it comes again, and an orderly stream never reads what it has landed.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        topic: str,
        log_path: str,
        state_path: str,
        records_per_file: int = RECORDS_PER_FILE,
        period: PartitionPeriod = HOURS,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.topic = topic
        self.log_path = log_path
        self.undecodable_path = f"{state_path}/undecodable"
        self.records_per_file = records_per_file
        self.period = period
        self.marks = ByBatch(spark, f"{state_path}/marks")
        self._marked = self.marks.complete()[-1:]
        for path in (self.log_path, self.undecodable_path):
            Location(spark, path).make_folder()

    def start(
        self, records: DataFrame, checkpoint: str, trigger: Pace = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start the query on a stream of topic records."""
        topic_records = records.filter(
            (F.col("topic") == self.topic) & F.isnotnull("record_value")
        )
        return run_stream(topic_records, self._apply, checkpoint, trigger)

    def landed(self, pattern: str = "topic=*") -> DataFrame:
        """Read landed events and their record ID columns from the directories matching a glob."""
        schema = StructType(
            [
                *self.spec.log_schema,
                *[RECORD_SCHEMA[name] for name in RECORD_ID_COLUMNS],
            ]
        )
        # The log may also hold snapshots and rewritten hourly partitions, whose layout differs.
        paths = Location(self.spark, self.log_path).matches(pattern)
        schema.add(self.period.folder, LongType())
        return read_folders(self.spark, schema, paths, self.log_path)

    def undecodable(self) -> DataFrame:
        """Return the quarantined records in their raw form."""
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.undecodable_path)

    def _apply(self, batch: MicroBatch) -> None:
        # A single shuffle: range partitioning co-locates duplicates, gives each file consecutive
        # offsets and splits a skewed topic partition across tasks.
        deduplicated = batch.rows.repartitionByRange(*RECORD_ID_COLUMNS).distinct()
        with cached(deduplicated.withColumn("decodable", is_decodable())) as records:
            high_water_marks = self.marks.read(_MARK_SCHEMA, self._marked)
            new_records = (
                self._not_landed(records, high_water_marks) if self._marked else records
            )
            last_batch_id = (
                self._marked[0]
                if self._marked
                else get_log_high_water_mark(self.spark, self.log_path)[0]
            )
            batch_id = claim_batch_id(self.spark, self.log_path, last_batch_id)
            offsets_by_partition = high_water_marks.union(
                records.select(*RECORD_ID_COLUMNS)
            ).groupBy(*_PARTITION)
            self.marks.write(
                offsets_by_partition.agg(F.max("mark").alias("mark")), batch_id
            )
            self._marked = [batch_id]

            events = new_records.filter("decodable").select(
                *RECORD_ID_COLUMNS,
                value_fields(self.spec.envelope_schema),
                record_position(F.col("partition_no"), F.col("offset_no")).alias("seq"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
            with_period = events.select("*", self.period.start(F.col("ts_ms")))
            self._append(with_period, self.log_path, [*_PARTITION, self.period.folder])
            corrupt_records = (
                new_records.filter("NOT decodable")
                .drop("decodable")
                .hint("rebalance", *_PARTITION)
            )
            self._append(corrupt_records, self.undecodable_path, _PARTITION)

    def _not_landed(self, records: DataFrame, high_water_marks: DataFrame) -> DataFrame:
        possible_duplicates = records.join(high_water_marks, _PARTITION).filter(
            F.col("offset_no") <= F.col("mark")
        )
        events = possible_duplicates.select(value_fields(self.spec.envelope_schema))
        period_starts = self.period.starts_in(events, "ts_ms")
        if not period_starts:
            return records
        # Spark writes events with a null timestamp to __HIVE_DEFAULT_PARTITION__.
        period_patterns = ",".join(
            "__*" if start is None else str(start) for start in period_starts
        )
        landed = self.landed(
            f"topic=*/partition_no=*/{self.period.folder}={{{period_patterns}}}"
        )
        existing_ids = landed.select(*RECORD_ID_COLUMNS).union(
            self.undecodable().select(*RECORD_ID_COLUMNS)
        )
        duplicate_ids = existing_ids.join(
            possible_duplicates, list(RECORD_ID_COLUMNS), "left_semi"
        )
        return records.join(duplicate_ids, list(RECORD_ID_COLUMNS), "left_anti")

    def _append(self, df: DataFrame, path: str, partition_cols: list[str]) -> None:
        (
            df.sortWithinPartitions(*partition_cols, "offset_no")
            .write.mode("append")
            .option("maxRecordsPerFile", self.records_per_file)
            .partitionBy(*partition_cols)
            .parquet(path)
        )
