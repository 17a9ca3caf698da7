"""The three Spark tables that store a replica.

    changes/batch_id=<n>/   append-only change log, partitioned by batch
    commits/batch_id=<n>/   one row per completed write, with its commit hash and timestamp
    bases/<batch>_.../      full snapshot as of a batch, bucketed by key

A full-overwrite batch is also bucketed and serves as the initial base snapshot. Partitions are
registered in the Spark catalog only after they are committed, so SQL never sees a failed write.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.text import quote_name
from rowtide.functions.times import epoch_ms
from rowtide.sources import catalog
from rowtide.sources.files import Location
from rowtide.tables import views
from rowtide.tables.partitioned import MARK_SUCCESS, ByBatch

_COMMITS_SCHEMA = (
    "commit_hash string, committed_at timestamp, first_batch long, buckets int"
)


class Commit(NamedTuple):
    """A table version spanning ``first_batch`` (with ``buckets`` buckets) through ``batch_id``."""

    batch_id: int = 0
    first_batch: int = 0
    buckets: int = 0
    committed_ms: int = 0


class ReplicaTables:
    """The tables under ``path``, named ``<database>.<prefix>_...``. Assumes a single writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str,
        prefix: str,
        key: Sequence[str],
        schema: StructType,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self._name = lambda suffix: catalog.qualified_name(
            database, f"{prefix}_{suffix}"
        )
        self.change_table, self.commit_table = self._name("changes"), self._name(
            "commits"
        )
        self._changes = ByBatch(spark, f"{path}/changes")
        self._commits = ByBatch(spark, f"{path}/commits")
        self._file_schema = StructType([*schema]).add("_appended", "boolean")

        catalog.create_database(spark, database, f"{path}/catalog")
        for table, storage, file_schema in (
            (self.change_table, self._changes, self._file_schema),
            (self.commit_table, self._commits, StructType.fromDDL(_COMMITS_SCHEMA)),
        ):
            table_schema = StructType([*file_schema]).add("batch_id", "long")
            catalog.register_parquet(
                spark, table, storage.path, table_schema, "PARTITIONED BY (batch_id)"
            )
        committed_ids = self._commits.complete()
        if committed_ids:
            num_registered = len(
                spark.sql(f"SHOW PARTITIONS {self.commit_table}").collect()
            )
            self._add_partitions(committed_ids[num_registered:])
        self._head = self._read_commit(committed_ids[-1]) if committed_ids else Commit()

    def head(self) -> Commit:
        """Return the latest commit, checking for new commits made by other jobs."""
        candidate_ids = range(
            self._head.batch_id + 1, self._changes.unused(self._head.batch_id)
        )
        if committed_ids := [
            batch_id for batch_id in candidate_ids if self.is_committed(batch_id)
        ]:
            self._add_partitions(committed_ids)
            self._head = self._read_commit(committed_ids[-1])
        return self._head

    def is_committed(self, batch_id: int) -> bool:
        return self._commits.is_complete(batch_id)

    def commit_of(self, batch_id: int | None) -> Commit:
        """Return a batch's commit. None selects the latest commit and 0 the empty table."""
        head = self.head()
        if batch_id in (None, head.batch_id):
            return head
        if batch_id and not self.is_committed(batch_id):
            raise ValueError(f"{self.path} has no commit of batch {batch_id}")
        return self._read_commit(batch_id) if batch_id else Commit()

    def write_changes(self, df: DataFrame, *, appended: bool = False) -> Commit:
        """Write an uncommitted batch that upserts by key, or appends if ``appended`` is set."""
        head = self.head()
        batch_id = self._changes.unused(head.batch_id)
        self._changes.write(
            self._typed(df, appended).sortWithinPartitions(*self.key), batch_id
        )
        return head._replace(batch_id=batch_id)

    def write_all(self, df: DataFrame, buckets: int) -> Commit:
        """Write an uncommitted batch that overwrites the entire table."""
        batch_id = self._changes.unused(self.head().batch_id)
        self._write_bucketed(df, buckets, str(batch_id), self._changes.folder(batch_id))
        return Commit(batch_id, batch_id, buckets)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a batch, whether or not it is committed."""
        return self._changes.read(self.schema, [batch_id] if batch_id else [])

    def commit(self, pending: Commit) -> None:
        """Record a written batch in the commit table with a strictly increasing timestamp."""
        now_ms = max(epoch_ms(datetime.now(timezone.utc)), self._head.committed_ms + 1)
        sha = hashlib.sha256(
            f"{self.path} {pending.batch_id} {now_ms}".encode()
        ).hexdigest()[:40]
        commit_df = self.spark.sql(
            f"SELECT '{sha}' AS commit_hash, timestamp_millis({now_ms}) AS committed_at, "
            f"{pending.first_batch}L AS first_batch, {pending.buckets} AS buckets"
        )
        self._commits.write(commit_df, pending.batch_id)
        self._add_partitions([pending.batch_id])
        self._head = pending._replace(committed_ms=now_ms)

    def write_base(self, commit: Commit, df: DataFrame, buckets: int | None) -> None:
        """Write ``df`` as a commit's base snapshot. Safe to run concurrently with the writer."""
        buckets = buckets or self.base(commit)[2]
        attempt = len(
            Location(self.spark, f"{self.path}/bases").matches(f"{commit.batch_id}_*")
        )
        base_name = f"{commit.batch_id}_{attempt}_{buckets}"
        self._write_bucketed(df, buckets, base_name, f"{self.path}/bases/{base_name}")

    def base(self, commit: Commit) -> tuple[str, int, int]:
        """Return the table, batch ID and bucket count of a commit's latest usable base snapshot."""
        if not commit.batch_id:
            return f"(SELECT * FROM {self.change_table} WHERE false)", 0, 0
        markers = Location(self.spark, f"{self.path}/bases").matches("*/_SUCCESS")
        snapshots = [
            tuple(map(int, marker.split("/")[-2].split("_"))) for marker in markers
        ]
        if candidates := [
            s for s in snapshots if commit.first_batch <= s[0] <= commit.batch_id
        ]:
            batch_id, attempt, buckets = max(candidates)
            base_name = f"{batch_id}_{attempt}_{buckets}"
            folder = f"{self.path}/bases/{base_name}"
        else:
            batch_id = commit.first_batch
            buckets = commit.buckets
            base_name = batch_id
            folder = self._changes.folder(batch_id)
        table = self._name(f"base_{base_name}")
        key = ", ".join(map(quote_name, self.key))
        bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
        catalog.register_parquet(
            self.spark, table, folder, self._file_schema, bucket_spec
        )
        return table, batch_id, buckets

    def query(self, commit: Commit) -> str:
        """Return SQL that selects the stored rows as of a commit."""
        return views.current_rows_sql(
            *self._sources(commit), self.key, self.schema.names
        )

    def read(
        self, commit: Commit, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the rows of ``query``, applying ``key_filter`` to each table before the join."""
        base, recent = self._sources(commit)
        sql = views.current_rows_sql(
            "{base}", recent and "{recent}", self.key, self.schema.names
        )
        sources = {"base": base, "recent": recent} if recent else {"base": base}
        filtered_dfs = {
            name: key_filter(self.spark.sql(f"SELECT * FROM {s}"))
            for name, s in sources.items()
        }
        return self.spark.sql(sql, **filtered_dfs)

    def _sources(self, commit: Commit) -> tuple[str, str | None]:
        base, base_batch_id, _ = self.base(commit)
        batch_filter = f"batch_id > {base_batch_id} AND batch_id <= {commit.batch_id}"
        recent = f"(SELECT * FROM {self.change_table} WHERE {batch_filter})"
        return base, recent if base_batch_id < commit.batch_id else None

    def _typed(self, df: DataFrame, appended: bool = False) -> DataFrame:
        input_columns = {name: quote_name(name) for name in df.columns}
        cast_exprs = [
            f"CAST({input_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()})"
            f" AS {quote_name(f.name)}"
            for f in self.schema
        ]
        return df.selectExpr(*cast_exprs, f"{appended} AS _appended")

    def _write_bucketed(
        self, df: DataFrame, buckets: int, base_name: str, folder: str
    ) -> None:
        # Rebalancing assigns each bucket to one task, or splits it if a hot key causes skew.
        bucket = F.pmod(F.hash(*self.key), F.lit(buckets))
        rebalanced_df = (
            self._typed(df).withColumn("_bucket", bucket).hint("rebalance", "_bucket")
        )
        writer = (
            rebalanced_df.drop("_bucket")
            .write.bucketBy(buckets, *self.key)
            .sortBy(*self.key)
        )
        path = Location(self.spark, folder).absolute
        writer.saveAsTable(
            self._name(f"base_{base_name}"), format="parquet", path=path, **MARK_SUCCESS
        )

    def _add_partitions(self, batch_ids: Sequence[int]) -> None:
        for table in (self.change_table, self.commit_table):
            catalog.add_partitions(self.spark, table, "batch_id", batch_ids)

    def _read_commit(self, batch_id: int) -> Commit:
        df = self.spark.table(self.commit_table).filter(F.col("batch_id") == batch_id)
        return Commit(
            *df.select(*Commit._fields[:3], F.unix_millis("committed_at")).collect()[0]
        )
