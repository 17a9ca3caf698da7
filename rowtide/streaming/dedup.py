"""Deduplicate an at-least-once stream into a log that contains each change exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from rowtide.functions.text import digest
from rowtide.functions.times import HOURS, PartitionPeriod
from rowtide.operators.delivery import CHANGE_IDENTITY_COLUMNS
from rowtide.operators.envelopes import is_valid
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import latest_per_key
from rowtide.spec import TableSpec
from rowtide.streaming.runner import CONTINUOUS, MicroBatch, Pace, run_stream
from rowtide.tables.partitioned import TimePartitionedTable
from rowtide.workspace import cached


def read_matching_rows(
    table: TimePartitionedTable, events: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` that match any of ``events`` on ``join_keys``.

    The join keys must determine a row's time partition. Only the partitions that ``events`` fall
    in are read, and they are filtered before any shuffle.
    """
    return lookup_join(
        table.during(events),
        events.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )


def append_if_absent(
    table: TimePartitionedTable, events: DataFrame, dedup_keys: Sequence[str]
) -> None:
    """Append the events whose ``dedup_keys`` are not in the table. ``events`` must be distinct.

    The table itself serves as the deduplication state. Unlike a state store it needs no watermark,
    so duplicates are detected no matter how late they arrive.
    """
    existing_keys = read_matching_rows(table, events, dedup_keys).select(*dedup_keys)
    table.append(lookup_join(events, existing_keys, dedup_keys, "left_anti"))


class DeduplicatedLog:
    """A change log that stores only the first delivery of each valid change in a stream.

    Each change is stored with a ``digest``, so deduplication does not read the stored row images.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        period: PartitionPeriod = HOURS,
    ) -> None:
        self.spec = spec
        self.events = TimePartitionedTable(
            spark, path, spec.log_schema.add("digest", BinaryType()), period
        )

    def start(
        self, change_log: DataFrame, checkpoint: str, trigger: Pace = CONTINUOUS
    ) -> StreamingQuery:
        """Start the query on a stream of change events."""
        return run_stream(
            change_log.filter(is_valid(self.spec)), self._apply, checkpoint, trigger
        )

    def read(self) -> DataFrame:
        return self.events.read()

    def _apply(self, batch: MicroBatch) -> None:
        hashed_events = batch.rows.withColumns(
            {
                "digest": digest(F.struct(*CHANGE_IDENTITY_COLUMNS)),
                "earliness": F.bitwise_not("seq"),
            }
        )
        with cached(
            latest_per_key(hashed_events, ["digest"], ["earliness"])
        ) as first_deliveries:
            append_if_absent(self.events, first_deliveries, ["digest"])
