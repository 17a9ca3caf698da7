"""File system utilities for any storage that Spark can read: HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.session import adjusted


class Location:
    """A file or directory, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path. The catalog resolves relative paths against its own root."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob, in ascending order."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob, if any."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, data: bytes) -> None:
        """Write ``data`` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically write ``text`` to a new file. Fails if the file already exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def _glob(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._new_path(self._path, pattern)) or ()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.range(0).limit(0).select().to(schema)


def read_folders(
    spark: SparkSession,
    schema: StructType,
    paths: Sequence[str],
    base_path: str | None = None,
) -> DataFrame:
    """Read the Parquet files under ``paths``, discovering partitions below ``base_path`` if set."""
    if not paths:
        return empty_dataframe(spark, schema)
    options = {"basePath": base_path} if base_path else {"recursiveFileLookup": True}
    # By default, Spark would launch one file listing task per directory.
    num_tasks = spark.sparkContext.defaultParallelism
    with adjusted(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    ):
        return spark.read.schema(schema).options(**options).parquet(*paths)


def write_and_read(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, at most ``max_files`` per micro-batch."""
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
