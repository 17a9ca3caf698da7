"""The specification of a CDC source table, from which all its schemas are derived."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowtide.functions.conversions import (
    ColumnType,
    parse_column_type,
    serialize_column_type,
)

# Metadata columns that change events and replicas add to a table's own columns.
RESERVED_NAMES = frozenset(
    {"before", "after", "op", "ts_ms", "seq", "batch_id", "partition_no", "offset_no"}
    | {"last_updated", "merged_batch", "merge", "recording", "other_fields"}
    | {"commit_batch", "commit_hash", "committed_at", "superseded_at"}
)


@dataclass(frozen=True)
class TableSpec:
    """The definition of a source table used by the replication jobs.

    Column names are lower case in dumps and replicas, and upper case in change events and in
    the serving view.

    Attributes:
        name: The name of the replica and of its bookmark.
        key: The primary key columns.
        columns: All columns, including the key, in table order.
        buckets: The number of buckets for a new replica, which is hash-bucketed by key.
        view: The name of the serving view, if the table has one.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, ColumnType]
    buckets: int = 16
    view: str | None = None

    def __post_init__(self) -> None:
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(f"the key {self.key} must name columns of {self.name}")
        if conflicts := RESERVED_NAMES.intersection(self.columns):
            raise ValueError(
                f"{self.name} uses the reserved column names {sorted(conflicts)}"
            )

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Parse a spec from a JSON object of its attributes, with column types given by name."""
        config = json.loads(text)
        columns = {
            name: parse_column_type(col_type)
            for name, col_type in config["columns"].items()
        }
        return cls(**{**config, "key": tuple(config["key"]), "columns": columns})

    def to_json(self) -> str:
        """Serialize the spec to the JSON format accepted by ``from_json``."""
        columns = {
            name: serialize_column_type(col_type)
            for name, col_type in self.columns.items()
        }
        return json.dumps({**vars(self), "columns": columns})

    @property
    def payload(self) -> list[str]:
        """The non-key columns, in table order."""
        return [name for name in self.columns if name not in self.key]

    @property
    def single_key(self) -> str:
        """The key column, for operators that do not support composite keys."""
        if len(self.key) != 1:
            raise ValueError(f"{self.name} has the composite key {self.key}")
        return self.key[0]

    @property
    def row_schema(self) -> StructType:
        """The schema of a replica row."""
        return StructType(
            [
                StructField(name, col_type.replica)
                for name, col_type in self.columns.items()
            ]
        )

    @property
    def image_schema(self) -> StructType:
        """The schema of a change event's before and after images."""
        return StructType(
            [
                StructField(name.upper(), col_type.log)
                for name, col_type in self.columns.items()
            ]
        )

    @property
    def envelope_schema(self) -> StructType:
        """The schema of a change event: before and after images, operation and timestamp."""
        return (
            StructType()
            .add("before", self.image_schema)
            .add("after", self.image_schema)
            .add("op", StringType())
            .add("ts_ms", LongType())
        )

    @property
    def log_schema(self) -> StructType:
        """The change log schema: the envelope plus its sequence number and landing batch ID."""
        return self.envelope_schema.add("seq", LongType()).add("batch_id", LongType())

    def narrowed(self, *payload: str) -> TableSpec:
        """Return a copy of the spec with only the key and the given columns."""
        return replace(
            self, columns={name: self.columns[name] for name in (*self.key, *payload)}
        )

    def widened(self, new_columns: Mapping[str, ColumnType]) -> TableSpec:
        """Return a copy of the spec with ``new_columns`` appended."""
        return replace(self, columns={**self.columns, **new_columns})
