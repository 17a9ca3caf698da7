"""Track replication progress per table as a high-water mark of applied change timestamps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.measures import high_water
from rowtide.functions.text import hash_suffix, hash_suffix_column
from rowtide.sources.files import Location


def latest_bookmarks(bookmarks: DataFrame) -> DataFrame:
    """Return the maximum ``last_ts`` per ``table_name``, or 0 where all values are null."""
    return bookmarks.groupBy("table_name").agg(high_water("last_ts").alias("last_ts"))


def get_bookmark(bookmarks: DataFrame, table_name: str) -> int:
    """Return the maximum ``last_ts`` for a table, or 0 if it has none."""
    return (
        bookmarks.filter(F.col("table_name") == table_name)
        .agg(high_water("last_ts"))
        .first()[0]
    )


@dataclass(frozen=True)
class Bookmarks:
    """A Parquet table of bookmarks, partitioned by replicated table and ``last_ts``.

    Advancing a bookmark only appends to that table's partition, so jobs for different tables can
    share the directory. Reads take the maximum ``last_ts``, so a bookmark never decreases.
    """

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        Location(self.spark, self.path).make_folder()

    def read(self) -> DataFrame:
        """Return exactly one row of ``table_name`` and ``last_ts`` per table."""
        schema = "table_name string, table string, last_ts long"
        return latest_bookmarks(self.spark.read.schema(schema).parquet(self.path))

    def get(self, table_name: str) -> int:
        """Return a table's bookmark (0 if none) from partition names, without a Spark job."""
        partition_paths = Location(self.spark, self._partition(table_name)).matches(
            "last_ts=*"
        )
        return max(
            (int(path.rpartition("=")[2]) for path in partition_paths), default=0
        )

    def advance(self, table_name: str, last_ts: int) -> None:
        """Advance a table's bookmark to ``last_ts``."""
        df = self.spark.sql(
            "SELECT ? AS table_name, ? AS last_ts", args=[table_name, last_ts]
        )
        df.write.mode("append").partitionBy("last_ts").parquet(
            self._partition(table_name)
        )

    def advance_all(self, bookmarks: DataFrame) -> None:
        """Advance multiple bookmarks in one write, given rows of ``table_name`` and ``last_ts``."""
        df = latest_bookmarks(bookmarks).withColumn(
            "table", hash_suffix_column("table_name")
        )
        df.write.mode("append").partitionBy("table", "last_ts").parquet(self.path)

    def _partition(self, table_name: str) -> str:
        return f"{self.path}/table={hash_suffix(table_name)}"
