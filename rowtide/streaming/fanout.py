"""Fan out a multi-table CDC stream to one target per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.functions.text import hash_suffix, hash_suffix_column
from rowtide.operators.capture import LOGGED_COLUMNS, is_valid_change, with_topic
from rowtide.operators.latest import get_current_rows, latest_per_key
from rowtide.sources.files import Location, read_folders
from rowtide.streaming.runner import CONTINUOUS, MicroBatch, Pace, run_stream
from rowtide.tables.bookmarks import Bookmarks
from rowtide.tables.partitioned import ByBatch
from rowtide.workspace import cached

_KEY = ["table_name", "row_key"]
_SCHEMA = (
    StructType()
    .add("table_name", "string")
    .add("row_key", "string")
    .add("topic", "string")
    .add("logged_cols", LOGGED_COLUMNS)
    .add("op", "string")
    .add("ts_ms", "long")
    .add("seq", "long")
)
_PARTITIONED_SCHEMA = (
    StructType(list(_SCHEMA)).add("table", "string").add("batch_id", "long")
)


class TableFanout:
    """Maintains one merge-on-read target and one bookmark per table in a source schema.

    Each target is a partition, created on its table's first change. A micro-batch appends the
    latest change per key to all targets in a single write, without reading any of them. Reads
    select the latest change per key, so duplicates and out-of-order changes are harmless.
    ``compact`` merges the batches into a base snapshot, so reads only scan it and later batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, source_schema: str, topic_prefix: str
    ) -> None:
        self.spark = spark
        self.targets = f"{path}/tables"
        self.bases = f"{path}/bases"
        self.commits = f"{path}/commits"
        self.source_schema = source_schema
        self.topic_prefix = topic_prefix
        self.bookmarks = Bookmarks(spark, f"{path}/bookmarks")

    def start(
        self, changes: DataFrame, checkpoint: str, trigger: Pace = CONTINUOUS
    ) -> StreamingQuery:
        """Start the query on a multi-table CDC stream."""
        valid_changes = changes.filter(
            (F.col("schema_name") == self.source_schema) & is_valid_change()
        )
        return run_stream(
            with_topic(valid_changes, self.topic_prefix),
            self._apply,
            checkpoint,
            trigger,
        )

    def read(self, table: str | None = None) -> DataFrame:
        """Return the latest logged columns per non-deleted key of ``table`` (default: all tables)."""
        return get_current_rows(self._changes(table), _KEY)

    def compact(self) -> None:
        """Write the latest change per key to a new base snapshot. Safe to run while streaming.

        Deletes are retained, so a late-arriving older change cannot resurrect a deleted key.
        """
        last_batch_id = self._last_batch()
        if last_batch_id > self._newest_base()[1]:
            latest_changes = _rebalance_by_table(
                latest_per_key(self._changes(None), _KEY)
            )
            ByBatch(self.spark, f"{self.bases}/{last_batch_id:012}", "attempt").append(
                latest_changes, "table"
            )

    def _apply(self, batch: MicroBatch) -> None:
        # A retry reuses the same batch ID, which no base snapshot covers until it is committed.
        batch_id = self._last_batch() + 1
        with cached(
            latest_per_key(batch.rows.select(*_SCHEMA.names), _KEY)
        ) as change_set:
            rebalanced = _rebalance_by_table(
                change_set.withColumn("batch_id", F.lit(batch_id))
            )
            rebalanced.write.mode("append").partitionBy("table", "batch_id").parquet(
                self.targets
            )
            self.bookmarks.advance_all(change_set.withColumnRenamed("ts_ms", "last_ts"))
        Location(self.spark, f"{self.commits}/{batch_id:012}").write_bytes(b"")

    def _changes(self, table: str | None) -> DataFrame:
        """Return the union of the latest base snapshot and all later batches."""
        partition = "" if table is None else f"/table={hash_suffix(table)}"

        def get_existing_paths(root: str | None) -> list[str]:
            exists = root and Location(self.spark, root + partition).exists()
            return [root + partition] if exists else []

        base_path, base_batch_id = self._newest_base()
        batches = read_folders(
            self.spark,
            _PARTITIONED_SCHEMA,
            get_existing_paths(self.targets),
            self.targets,
        )
        deltas = batches.filter(F.col("batch_id") > base_batch_id).select(
            *_SCHEMA.names
        )
        return read_folders(self.spark, _SCHEMA, get_existing_paths(base_path)).union(
            deltas
        )

    def _newest_base(self) -> tuple[str | None, int]:
        """Return the latest complete base snapshot's path and last batch ID, or ``(None, 0)``."""
        success_markers = Location(self.spark, self.bases).matches(
            "*/attempt=*/_SUCCESS"
        )
        if not success_markers:
            return None, 0
        base_path = success_markers[-1].removesuffix("/_SUCCESS")
        return base_path, int(base_path.split("/")[-2])

    def _last_batch(self) -> int:
        return int(Location(self.spark, self.commits).last_match("[0-9]*") or 0)


def _rebalance_by_table(changes: DataFrame) -> DataFrame:
    """Rebalance so that a low-volume table gets one file and a skewed one is split across tasks."""
    return changes.withColumn("table", hash_suffix_column("table_name")).hint(
        "rebalance", "table"
    )
