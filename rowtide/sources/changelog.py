"""Read and write the landed change log, an append-only directory of Parquet change events.

Logs written by other tools often have no ``seq``. It is then derived from each event's row index
plus the starting position in a file name like ``<topic>+<partition>+<offset>.parquet``, so that
changes made in the same millisecond are still applied in the order they were produced. Events
without a ``batch_id`` are read as batch 0; ``rowtide.jobs.adoption`` assigns real batch IDs.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowtide.functions.measures import high_water, unique_row_id
from rowtide.functions.times import DAYS, HOURS
from rowtide.sources.files import Location, read_folders, stream_parquet
from rowtide.spec import TableSpec

HOUR_FOLDER = HOURS.folder

# A record's ``seq`` packs its offset into the low bits and its partition into the high bits. Dump
# events sort after all topic records, since a dump includes changes made in the same millisecond.
_OFFSET_BITS = 44
_FIRST_DUMP_POSITION = 2**62


def read_log(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    start_ms: float = -math.inf,
    end_ms: float = math.inf,
) -> DataFrame:
    """Read a log with the declared schema. Fields missing from a file are read as null.

    If bounds are given, only events with ``start_ms <= ts_ms < end_ms`` are read. Hourly and
    daily partitions outside that range are pruned without listing their files.
    """
    paths = _prune_log_paths(Location(spark, path), start_ms, end_ms)
    log_df = read_folders(spark, spec.log_schema, paths)
    if not paths:
        return log_df
    if start_ms > -math.inf:
        log_df = log_df.filter(F.col("ts_ms") >= start_ms)
    if end_ms < math.inf:
        log_df = log_df.filter(F.col("ts_ms") < end_ms)
    return _fill_missing_seq(log_df).withColumn("batch_id", F.zeroifnull("batch_id"))


def read_log_as_written(spark: SparkSession, path: str) -> DataFrame:
    """Read a log with the merged schema of all its files, including nested fields.

    Schema merging makes executors read every file footer, so ``read_log`` is cheaper when the
    declared columns are enough.
    """
    return spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(path)


def stream_log(
    spark: SparkSession, path: str, spec: TableSpec, max_files: int | None
) -> DataFrame:
    """Stream a log with the declared schema, oldest files first."""
    return _fill_missing_seq(stream_parquet(spark, path, spec.log_schema, max_files))


def append_to_log(events_df: DataFrame, path: str) -> None:
    """Append events to a log as new files."""
    events_df.write.mode("append").parquet(path)


def record_position(partition: Column, offset: Column) -> Column:
    """Return a topic record's ``seq``, which sorts by partition and then by offset."""
    return F.shiftleft(partition.cast("long"), _OFFSET_BITS).bitwiseOR(offset)


def get_log_high_water_mark(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a log's maximum ``batch_id`` and ``seq`` (0 if absent), reading only those columns."""
    if not Location(spark, path).last_match("[^_.]*"):
        return 0, 0
    log_df = spark.read.schema("batch_id long, seq long").parquet(
        path, recursiveFileLookup=True
    )
    return tuple(log_df.agg(high_water("batch_id"), high_water("seq")).first())


def claim_batch_id(spark: SparkSession, path: str, after: int) -> int:
    """Claim and return a batch ID greater than ``after`` and all IDs claimed for this log."""
    batch_id = (
        max(after, int(Location(spark, f"{path}/_batches").last_match("[0-9]*") or 0))
        + 1
    )
    Location(spark, f"{path}/_batches/{batch_id:019}").write_bytes(b"")
    return batch_id


def append_as_batch(
    events_df: DataFrame, path: str, after: tuple[int, int] = (0, 0)
) -> None:
    """Append event envelopes to a log as its next batch, assigning each a unique ``seq``.

    The new ``batch_id`` and ``seq`` values exceed both the log's high-water marks and the
    ``(batch_id, seq)`` pair in ``after``.
    """
    last_batch, last_seq = map(
        max, get_log_high_water_mark(events_df.sparkSession, path), after
    )
    batch_id = F.lit(claim_batch_id(events_df.sparkSession, path, last_batch)).cast(
        "long"
    )
    seq = max(last_seq + 1, _FIRST_DUMP_POSITION) + unique_row_id()
    append_to_log(events_df.withColumns({"seq": seq, "batch_id": batch_id}), path)


def write_hourly_log(log_df: DataFrame, path: str) -> None:
    """Write a log to a new path, partitioned by UTC hour of event time.

    Rebalancing writes one file for a low-volume hour and splits a high-volume hour across tasks
    according to its size. Events with a null timestamp share one partition. New events may be
    landed alongside these partitions in any layout.
    """
    (
        log_df.withColumn(HOUR_FOLDER, HOURS.start(F.col("ts_ms")))
        .hint("rebalance", HOUR_FOLDER)
        .write.partitionBy(HOUR_FOLDER)
        .parquet(path)
    )


def read_hourly_log(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read an entire hourly log, including the ``HOUR_FOLDER`` partition column."""
    return spark.read.schema(spec.log_schema.add(HOUR_FOLDER, LongType())).parquet(path)


def _prune_log_paths(log_dir: Location, start_ms: float, end_ms: float) -> list[str]:
    """Return the log paths to read, excluding time partitions outside the given range."""
    if (start_ms, end_ms) == (-math.inf, math.inf) or not log_dir.last_match("*=*"):
        return [log_dir.path]
    durations_ms = dict([HOURS, DAYS])

    def should_read(path: str) -> bool:
        column, _, value = path.rpartition("/")[2].partition("=")
        if column not in durations_ms:
            return column != "topic"
        return (
            bool(re.fullmatch(r"-?\d+", value))
            and start_ms - durations_ms[column] < int(value) < end_ms
        )

    topic_paths = log_dir.matches("topic=*/[^_.]*/[^_.]*") + log_dir.matches(
        "topic=*/[^_.]*.parquet"
    )
    return [
        path for path in log_dir.matches("[^_.]*") + topic_paths if should_read(path)
    ]


def _fill_missing_seq(log_df: DataFrame) -> DataFrame:
    def extract_from_file_name(group: int) -> Column:
        number = F.regexp_extract("_metadata.file_name", r"\+(\d+)\+(\d+)\.", group)
        return F.zeroifnull(number.try_cast("long"))

    fallback_seq = record_position(
        extract_from_file_name(1),
        extract_from_file_name(2) + F.col("_metadata.row_index"),
    )
    return log_df.withColumn("seq", F.coalesce("seq", fallback_seq))
