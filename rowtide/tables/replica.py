"""A versioned, merge-on-read replica of a source table."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from rowtide.functions.measures import high_water
from rowtide.functions.text import hash_suffix, quote_name
from rowtide.operators.latest import (
    LAST_POSITION,
    LOG_ORDER,
    latest_per_key,
    drop_stale_changes,
)
from rowtide.sources import catalog
from rowtide.sources.files import Location
from rowtide.spec import TableSpec
from rowtide.tables.replica_tables import Commit, ReplicaTables
from rowtide.tables.views import IS_LIVE, versions_sql
from rowtide.workspace import cached

# Use an IN predicate for up to this many integer keys, so Spark can prune buckets and pages.
_MAX_LISTED_KEYS = 1000


class Replica:
    """A source table's current rows, hash-bucketed by key. The constructor creates it if missing.

    Each row also stores ``last_updated`` and the ``op`` and log position of the change that wrote
    it. Deleted keys are retained as hidden tombstones, so a late-arriving older change cannot
    restore them. New columns in the spec are added to the table schema.

    Each write appends one batch of changes and one commit without modifying existing files. Reads
    join the base table with later changes; run ``compact`` as a separate job to limit that cost.

    Args:
        database: Database in which to publish SQL views. ``<spec.name>`` tracks the latest commit,
            ``<spec.name>_commits`` lists all commits and ``<spec.name>_versions`` contains the
            rows at each commit.
        order: The bigint columns that order the changes for each key.
        extra: Additional columns to store, populated from the changes when present.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        *,
        database: str | None = None,
        order: Sequence[str] = LOG_ORDER,
        extra: Mapping[str, DataType] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.database = database
        self.order = tuple(order)
        self._bookkeeping = {"last_updated": TimestampType(), "op": StringType()}
        self._bookkeeping |= {**dict.fromkeys(order, LongType()), **(extra or {})}
        self._attach(spec)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, *, database: str | None = None
    ) -> Replica:
        """Open an existing replica using the metadata stored at ``path``."""
        metadata = _read_metadata(spark, path.rstrip("/"))
        if metadata is None:
            raise FileNotFoundError(f"there is no replica at {path}")
        spec = TableSpec.from_json(metadata["spec"])
        return cls(spark, spec, path, database=database, order=metadata["order"])

    @property
    def version(self) -> int:
        """The batch ID of the latest commit, or 0 if there are no commits."""
        return self.tables.head().batch_id

    def commits(self) -> DataFrame:
        """Return the ``batch_id``, ``commit_hash`` and ``committed_at`` of every version."""
        is_committed = F.col("batch_id") <= self.version
        commits = self.spark.table(self.tables.commit_table).filter(is_committed)
        return commits.select("batch_id", "commit_hash", "committed_at")

    def stored(self, version: int | None = None) -> DataFrame:
        """Return a snapshot of a version, including tombstones. Later writes do not affect it."""
        return self.spark.sql(self.tables.query(self.tables.commit_of(version)))

    def rows(self, version: int | str | None = None) -> DataFrame:
        """Return the live rows at a batch ID or commit hash (the latest commit by default)."""
        if isinstance(version, str):
            if (
                commit := self.commits().filter(F.col("commit_hash") == version).first()
            ) is None:
                raise ValueError(f"{self.path} has no commit {version}")
            version = commit.batch_id
        return self.stored(version).filter(IS_LIVE)

    def rows_at(self, timestamp: datetime) -> DataFrame:
        """Return the live rows as of the latest commit at or before ``timestamp``."""
        commits = self.commits().filter(F.col("committed_at") <= F.lit(timestamp))
        return self.rows(commits.agg(high_water("batch_id")).first()[0])

    def lookup(self, *key_values: object) -> DataFrame:
        """Return the live rows for one key. A single-column key scans only one base bucket."""
        df = self.rows()
        for name, value in zip(self.spec.key, key_values, strict=True):
            df = df.filter(
                F.col(name) == F.lit(value).cast(self.spec.columns[name].replica)
            )
        return df

    def stored_for(self, changes: DataFrame) -> DataFrame:
        """Return rows and tombstones for the keys in ``changes``, filtering before table joins."""
        key_cols = list(self.spec.key)
        # Don't repartition, so a large key set is shuffled to the base's buckets, not vice versa.
        keys = changes.select(*key_cols)
        head = self.tables.head()
        if (
            head.batch_id
            and len(key_cols) == 1
            and isinstance(keys.schema[0].dataType, IntegralType)
        ):
            key_literals = [
                str(row[0]) for row in keys.dropna().take(_MAX_LISTED_KEYS + 1)
            ]
            if len(key_literals) <= _MAX_LISTED_KEYS:
                key_filter = f"{quote_name(key_cols[0])} IN ({', '.join(key_literals) or 'NULL'})"
                return self.tables.read(head, lambda df: df.filter(key_filter))
        return self.tables.read(head, lambda df: df.join(keys, key_cols, "left_semi"))

    def rows_of(self, changes: DataFrame) -> DataFrame:
        """Return the live rows for the keys in ``changes``."""
        return self.stored_for(changes).filter(IS_LIVE)

    def load(self, rows: DataFrame, as_of_ms: int | None = None) -> None:
        """Replace the table contents with ``rows`` as given.

        Later merges ignore changes to these rows made at or before ``as_of_ms``. If it is omitted,
        any change is treated as newer than the loaded rows.
        """
        rows = rows if as_of_ms is None else self.dated(rows, as_of_ms)
        self.commit(self.tables.write_all(rows, self.spec.buckets))

    def dated(self, rows: DataFrame, as_of_ms: int | None) -> DataFrame:
        """Assign a log position to rows not sourced from events, so redeliveries cannot undo them.

        The position sorts after all changes up to ``as_of_ms``. If ``as_of_ms`` is None, each row
        gets the later of its own position and that of the row it replaces.
        """
        if as_of_ms is not None:
            position = {
                **dict.fromkeys(self.order, LAST_POSITION),
                self.order[0]: as_of_ms,
            }
            return rows.withColumns(
                {name: F.lit(value) for name, value in position.items()}
            )
        key_cols = list(self.spec.key)
        incoming_positions = rows.select(
            *key_cols, *[name for name in self.order if name in rows.columns]
        )
        all_positions = (
            self.stored_for(rows)
            .select(*key_cols, *self.order)
            .unionByName(incoming_positions, True)
        )
        latest_positions = latest_per_key(all_positions, key_cols, self.order)
        return rows.drop(*self.order).join(latest_positions, key_cols)

    def rebuild(self, change_set: DataFrame, now: datetime | None = None) -> None:
        """Replace the table contents with the given latest change per key, in one commit."""
        self.load(_with_last_updated(change_set, now))

    def append(self, rows: DataFrame, now: datetime | None = None) -> None:
        """Append rows as new files without reading existing rows."""
        self._commit_unless_empty(self.write(rows, now, appended=True))

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows for ``keys``, which must be distinct. Newer changes can reinsert them."""
        order_cols = [name for name in self.order if name in keys.columns]
        tombstones = keys.select(*self.spec.key, *order_cols, F.lit("d").alias("op"))
        with cached(tombstones):
            self.apply(self.dated(tombstones, None))

    def apply(self, change_set: DataFrame, now: datetime | None = None) -> None:
        """Apply upserts and deletes in one commit, replacing all rows for the changed keys.

        The caller must ensure ``change_set`` has one change per key, each newer than the stored
        row. The replica is not read, so the cost depends only on the change set.
        """
        self._commit_unless_empty(self.write(change_set, now))

    def write(
        self,
        change_set: DataFrame,
        now: datetime | None = None,
        *,
        appended: bool = False,
    ) -> Commit:
        """Stage a batch, the first phase of ``apply``. Readers see it only after ``commit``."""
        if not self.version:
            return self.tables.write_all(
                _with_last_updated(change_set, now), self.spec.buckets
            )
        return self.tables.write_changes(
            _with_last_updated(change_set, now), appended=appended
        )

    def commit(self, pending_commit: Commit) -> None:
        """Commit a staged batch and refresh the views."""
        self.tables.commit(pending_commit)
        self._move_views()

    def name_version(self) -> None:
        """Create an empty commit, giving the current snapshot its own hash and timestamp."""
        self.commit(self.write(self.tables.batch(0)))

    def merge(self, changes: DataFrame, now: datetime | None = None) -> None:
        """Apply the latest change per key, unless the stored row is at least as recent.

        The result is the same however changes are ordered, duplicated or split across calls.
        Only changed rows are written, with ``last_updated`` set to ``now`` (default: current time).
        """
        with self.newer_changes(changes) as change_set:
            self.apply(change_set, now)

    @contextmanager
    def newer_changes(self, changes: DataFrame) -> Iterator[DataFrame]:
        """Yield the change set that ``merge`` would apply, for use inside the ``with`` block."""
        key_cols = list(self.spec.key)
        change_set = latest_per_key(changes, key_cols, self.order)
        if not self.version:
            yield change_set
            return
        with cached(change_set):
            # Rows older than every incoming change cannot make any change stale. Filtering them
            # out lets Spark use Parquet statistics to skip files that contain only such rows.
            time_col = F.col(self.order[0])
            min_ts = change_set.agg(
                F.coalesce(F.min(time_col), F.lit(LAST_POSITION))
            ).first()[0]
            current = self.stored_for(change_set).filter(time_col >= min_ts)
            yield drop_stale_changes(change_set, current, key_cols, self.order)

    def compact(
        self, forget_deletes_before_ms: int | None = None, *, buckets: int | None = None
    ) -> None:
        """Compact changes into a new base table. Creates no commit and can run during replication.

        Tombstones older than ``forget_deletes_before_ms`` are dropped. Choose a cutoff such that no
        older change can still arrive, since it would restore a deleted row. As the table grows,
        raise ``buckets`` to a multiple of ``spec.buckets`` to split each bucket across more tasks.
        """
        if buckets is not None and (buckets < 1 or buckets % self.spec.buckets):
            raise ValueError(f"buckets must be a multiple of {self.spec.buckets}")
        is_expired = (F.col("op") == "d") & (
            F.col(self.order[0]) < F.lit(forget_deletes_before_ms)
        )
        if (head := self.tables.head()).batch_id:
            retained_df = self.stored(head.batch_id).filter(
                ~is_expired.eqNullSafe(True)
            )
            self.tables.write_base(head, retained_df, buckets)
            self._move_views()

    def widen(self, spec: TableSpec) -> None:
        """Evolve the schema to add the new columns in ``spec``. They are null in existing rows."""
        self._attach(spec)
        self.publish_serving_view()

    def publish_serving_view(self, *, replace: bool = True) -> str | None:
        """Publish the serving view for dashboards and return its SQL name.

        Return None if the spec defines no view or the replica was opened without a database.
        """
        if not (self.database and self.spec.view):
            return None
        self._show_in(self.database)
        return catalog.publish_serving_view(
            self.spark, self.spec, self.database, replace=replace
        )

    def _commit_unless_empty(self, pending_commit: Commit) -> None:
        if self.tables.batch(pending_commit.batch_id).isEmpty():
            self._move_views()
        else:
            self.commit(pending_commit)

    def _attach(self, spec: TableSpec) -> None:
        """Persist the metadata needed to reopen the replica, and register its tables and views."""
        stored_metadata = _read_metadata(self.spark, self.path)
        merged_spec = spec
        system_columns = self._bookkeeping
        if stored_metadata:
            merged_spec = TableSpec.from_json(stored_metadata["spec"]).widened(
                spec.columns
            )
            system_columns = {
                f.name: f.dataType
                for f in StructType.fromJson(stored_metadata["others"])
            } | system_columns
        system_schema = StructType()
        for name, data_type in system_columns.items():
            system_schema.add(name, data_type)
        schema = StructType([*merged_spec.row_schema, *system_schema])
        metadata = stored_metadata or {"id": uuid.uuid4().hex, "order": self.order}
        if not (
            metadata_file := Location(
                self.spark, f"{self.path}/spec/{len(schema):05}.json"
            )
        ).exists():
            schema_metadata = {
                "spec": merged_spec.to_json(),
                "others": system_schema.jsonValue(),
            }
            metadata_file.create_text(json.dumps(metadata | schema_metadata))

        # The suffix lets a replica at a new path take over the views of an older one.
        suffix = hash_suffix(metadata["id"] + Location(self.spark, self.path).absolute)
        name_parts = self.database or f"rowtide_{suffix}", f"{spec.name}_{suffix}"
        self.tables = ReplicaTables(
            self.spark, self.path, *name_parts, spec.key, schema
        )
        self.spec, self._columns, self._shown = (
            spec,
            [*merged_spec.columns, "last_updated"],
            {},
        )
        if self.database:
            Location(self.spark, f"{self.path}/published/{self.database}").make_folder()
            self._show_in(self.database)

    def _move_views(self) -> None:
        """Refresh the views in every database of this catalog where they are published."""
        for path in Location(self.spark, f"{self.path}/published").matches("*"):
            if self.spark.catalog.databaseExists(
                quote_name(database := path.rpartition("/")[2])
            ):
                self._show_in(database)

    def _show_in(self, database: str) -> None:
        def publish(suffix: str, query: str) -> None:
            view_name = catalog.qualified_name(database, self.spec.name + suffix)
            catalog.publish_view(self.spark, view_name, query)

        commit_table = self.tables.commit_table
        change_table = self.tables.change_table
        if database not in self._shown:
            publish(
                "_commits",
                f"SELECT batch_id, commit_hash, committed_at FROM {commit_table}",
            )
            version_cols = [*self._columns, *self.order]
            publish(
                "_versions",
                versions_sql(commit_table, change_table, self.spec.key, version_cols),
            )
        if (snapshot_sql := self.tables.query(self.tables.head())) != self._shown.get(
            database
        ):
            select_list = ", ".join(map(quote_name, self._columns))
            publish("", f"SELECT {select_list} FROM ({snapshot_sql}) WHERE {IS_LIVE}")
            self._shown[database] = snapshot_sql


def _read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Return the stored metadata with the widest schema, or None if the replica does not exist."""
    latest_file = Location(spark, f"{path}/spec").last_match("*.json")
    return latest_file and json.loads(
        Location(spark, f"{path}/spec/{latest_file}").read_text()
    )


def _with_last_updated(rows: DataFrame, now: datetime | None) -> DataFrame:
    return rows.withColumn(
        "last_updated", F.current_timestamp() if now is None else F.lit(now)
    )
