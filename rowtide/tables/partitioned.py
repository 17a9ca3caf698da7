"""Append-only Parquet tables, partitioned so that jobs read only the partitions they need.

Files are never overwritten or deleted, so concurrent reads are safe and retries cannot lose data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.times import HOURS, PartitionPeriod
from rowtide.sources.files import Location, read_folders

# Completed writes are detected by the ``_SUCCESS`` marker, which some clusters disable.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


@dataclass(frozen=True)
class ByBatch:
    """A table of ``<column>=<partition_id>`` partitions, each written by a single job.

    A partition is complete once Spark has written its ``_SUCCESS`` marker. A retry after a failure
    uses a new partition ID.
    """

    spark: SparkSession
    path: str
    column: str = "batch_id"

    def folder(self, partition_id: int) -> str:
        return f"{self.path}/{self.column}={partition_id}"

    def is_complete(self, partition_id: int) -> bool:
        return Location(self.spark, f"{self.folder(partition_id)}/_SUCCESS").exists()

    def complete(self) -> list[int]:
        """Return the IDs of completed partitions in ascending order."""
        markers = Location(self.spark, self.path).matches(f"{self.column}=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def unused(self, after_id: int) -> int:
        """Return the first partition ID after ``after_id`` that no write attempt has used."""
        partition_id = after_id + 1
        while Location(self.spark, self.folder(partition_id)).exists():
            partition_id += 1
        return partition_id

    def write(self, df: DataFrame, partition_id: int, *partition_cols: str) -> None:
        """Write a new partition. ``partition_id`` must not have been used by an earlier attempt."""
        df.write.options(**MARK_SUCCESS).partitionBy(*partition_cols).parquet(
            self.folder(partition_id)
        )

    def append(self, df: DataFrame, *partition_cols: str) -> None:
        """Write to the first unused partition after the last completed one."""
        self.write(df, self.unused(max(self.complete(), default=0)), *partition_cols)

    def read(self, schema: StructType, partition_ids: list[int]) -> DataFrame:
        return read_folders(
            self.spark,
            schema,
            [self.folder(partition_id) for partition_id in partition_ids],
        )


@dataclass(frozen=True)
class TimePartitionedTable:
    """A table with one partition per ``period`` of the epoch-millisecond column ``clock``."""

    spark: SparkSession
    path: str
    schema: StructType
    period: PartitionPeriod = HOURS
    clock: str = "ts_ms"

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def append(self, df: DataFrame) -> None:
        """Append rows, rebalancing so small partitions get one file and large ones many tasks."""
        partition_col = self.period.folder
        output_df = df.select(*self.schema.names, self.period.start(F.col(self.clock)))
        output_df.hint("rebalance", partition_col).write.mode("append").partitionBy(
            partition_col
        ).parquet(self.path)

    def read(self, since_ms: float = float("-inf")) -> DataFrame:
        """Read partitions that end after ``since_ms``, without listing files in earlier ones."""
        paths = Location(self.spark, self.path).matches(f"{self.period.folder}=*")
        selected_paths = [
            p for p in paths if int(p.rpartition("=")[2]) + self.period.ms > since_ms
        ]
        return read_folders(self.spark, self.schema, selected_paths)

    def during(self, events: DataFrame) -> DataFrame:
        """Read only the partitions that cover the timestamps in ``events``."""
        period_starts = (
            self.period.starts_in(events, self.clock) if self.exists() else []
        )
        locations = [
            Location(self.spark, f"{self.path}/{self.period.folder}={s}")
            for s in period_starts
        ]
        return read_folders(
            self.spark, self.schema, [loc.path for loc in locations if loc.exists()]
        )
