"""Replicate directly from a topic, evolving the replica's schema when the source adds columns."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from rowtide.functions.conversions import TEXT
from rowtide.functions.text import hash_suffix_column
from rowtide.operators.envelopes import flatten, filter_valid_events
from rowtide.sources.topic import TOPIC_ORDER, decode, value_fields
from rowtide.spec import RESERVED_NAMES, TableSpec
from rowtide.streaming.runner import CONTINUOUS, MicroBatch, Pace, run_stream
from rowtide.tables.replica import Replica
from rowtide.workspace import cached

logger = logging.getLogger(__name__)

_ENTRIES = ArrayType(StructType().add("key", "string").add("value", "string"))


class EvolvingReplication:
    """Merges a topic's events into a replica, adding a column for each new row image field.

    A column is added just before its first non-null value is written, and is null for earlier
    rows. It stores the value's JSON text, to be cast on read, so a field's type may change at any
    time. ``CHANNEL`` becomes ``channel``; a name that is reserved, or is not a plain upper-case
    identifier, becomes ``field_<name>_<digest>``.

    To stop a faulty producer from growing the schema without bound, new fields are stored as
    key-value pairs in ``other_fields`` once the table reaches ``max_columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        topic: str,
        path: str,
        *,
        database: str | None = None,
        max_columns: int = 1000,
    ) -> None:
        self.declared = spec
        self.topic = topic
        self.max_columns = max_columns
        Replica(spark, spec, path, order=TOPIC_ORDER, extra={"other_fields": _ENTRIES})
        self.replica = Replica.open(spark, path, database=database)
        self.replica.publish_serving_view()

    def start(
        self, records: DataFrame, checkpoint: str, trigger: Pace = CONTINUOUS
    ) -> StreamingQuery:
        """Start the query on a stream of topic records."""
        # Decode only the key here. Full row images are decoded only for records that get merged.
        key_spec = self.declared.narrowed()
        events = decode(
            records.filter(F.col("topic") == self.topic), key_spec.envelope_schema
        )
        events = filter_valid_events(events, key_spec).select(
            *key_spec.key, *TOPIC_ORDER, "record_value"
        )
        return run_stream(events, self._apply, checkpoint, trigger)

    def _apply(self, batch: MicroBatch) -> None:
        id_cols = ["partition_no", "offset_no"]
        map_envelope = value_fields(
            "op string, before map<string,string>, after map<string,string>"
        )
        image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
        typed_envelope = value_fields(self.declared.envelope_schema)
        with self.replica.newer_changes(batch.rows) as newer_changes:
            decoded = newer_changes.select(*id_cols, "record_value", map_envelope)
            with cached(
                decoded.select(*id_cols, "record_value", image.alias("_image"))
            ) as records:
                column_mapping = self._columns_for(records)
                mapped_fields = [*self.declared.image_schema.names, *column_mapping]
                extra_cols = {
                    name: F.col("_image")[field]
                    for field, name in column_mapping.items()
                }
                extra_cols["other_fields"] = _entries_excluding(mapped_fields)
                changes = flatten(
                    records.select(*id_cols, "_image", typed_envelope), self.declared
                )
                self.replica.apply(changes.withColumns(extra_cols))

    def _columns_for(self, records: DataFrame) -> dict[str, str]:
        """Add columns up to ``max_columns`` and return a map of undeclared fields to columns."""
        spec = self.replica.spec
        fields = records.select(
            F.inline(_entries_excluding(self.declared.image_schema.names))
        )
        candidates = (
            fields.select("key")
            .distinct()
            .withColumn("name", _column_name(F.col("key")))
        )
        is_new = ~F.col("name").isin(list(spec.columns))
        column_mapping = dict(
            candidates.orderBy(is_new, "name").take(
                max(self.max_columns, len(spec.columns))
            )
        )
        missing_cols = [
            name for name in column_mapping.values() if name not in spec.columns
        ]
        if cols_to_add := missing_cols[: max(0, self.max_columns - len(spec.columns))]:
            logger.info("%s gains the columns %s", spec.name, ", ".join(cols_to_add))
            self.replica.widen(spec.widened(dict.fromkeys(cols_to_add, TEXT)))
        return {
            field: name
            for field, name in column_mapping.items()
            if name in self.replica.spec.columns
        }


def _entries_excluding(fields: list[str]) -> Column:
    return F.filter(
        F.map_entries("_image"), lambda e: e.value.isNotNull() & ~e.key.isin(fields)
    )


def _column_name(field: Column) -> Column:
    is_valid_name = field.rlike(r"\A[A-Z][A-Z0-9_$#]*\z") & ~F.lower(field).isin(
        *RESERVED_NAMES
    )
    sanitized_name = F.lower(
        F.regexp_replace(F.substring(field, 1, 40), "[^A-Za-z0-9]", "_")
    )
    fallback_name = F.concat_ws(
        "_", F.lit("field"), sanitized_name, hash_suffix_column(field)
    )
    return F.when(is_valid_name, F.lower(field)).otherwise(fallback_name)
