"""A directory of Parquet tables covering one replication pipeline, from source to replica."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowtide.functions.conversions import INSTANT_AS_DATE
from rowtide.operators.capture import LOGGED_COLUMNS
from rowtide.operators.envelopes import flatten
from rowtide.sales import SALES
from rowtide.sources.files import stream_parquet
from rowtide.sources.topic import RECORD_SCHEMA

# When the two dumps were taken: 2025-03-07 and 2025-03-15, at midnight UTC.
PRIOR_DUMP_MS = 1_741_305_600_000
NEW_DUMP_MS = 1_741_996_800_000

_DUMP_SCHEMA = StructType(
    [
        StructField(
            name, TimestampType() if col_type == INSTANT_AS_DATE else col_type.log
        )
        for name, col_type in SALES.columns.items()
    ]
)

SCHEMAS = {
    "source_prior": _DUMP_SCHEMA,
    "source_now": _DUMP_SCHEMA,
    "captured_changes": StructType()
    .add("seq", LongType())
    .add("schema_name", StringType())
    .add("table_name", StringType())
    .add("op", StringType())
    .add("ts_ms", LongType())
    .add("row_key", StringType())
    .add("logged_cols", LOGGED_COLUMNS),
    "topic_records": RECORD_SCHEMA,
    "offset_commits": StructType()
    .add("commit_no", LongType())
    .add("consumer_group", StringType())
    .add("topic", StringType())
    .add("partition_no", LongType())
    .add("next_offset", LongType())
    .add("committed_at", TimestampType()),
    "change_log": SALES.log_schema,
    "commit_log": StructType()
    .add("batch_id", LongType())
    .add("commit_hash", StringType())
    .add("committed_at", TimestampType()),
    "cdc_watermark": StructType()
    .add("table_name", StringType())
    .add("last_ts", LongType()),
    "replica_rows": SALES.row_schema.add("last_updated", TimestampType()),
}


@dataclass(frozen=True)
class Dataset:
    """A directory with one ``<table>.parquet`` file or subdirectory per table in ``SCHEMAS``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, max_files: int) -> DataFrame:
        """Read a table as a stream, with at most ``max_files`` files per micro-batch."""
        return stream_parquet(self.spark, self.path(table), SCHEMAS[table], max_files)

    def changes(self) -> DataFrame:
        """Return the valid change log events, flattened and converted to the replica's types."""
        return flatten(self.read("change_log"), SALES)
