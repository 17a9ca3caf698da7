"""Jobs that write change events from source table dumps or to roll back earlier events.

Each run appends one new batch to the log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.measures import high_water
from rowtide.operators.capture import (
    capture_changes,
    build_delete_events,
    build_change_events,
    cast_to_log_types,
    build_snapshot_events,
)
from rowtide.operators.envelopes import flatten
from rowtide.operators.latest import get_current_rows
from rowtide.operators.reconcile import compare_key_ranges, filter_key_ranges
from rowtide.operators.versions import net_changes
from rowtide.sources.changelog import append_as_batch
from rowtide.sources.files import Location
from rowtide.spec import TableSpec
from rowtide.workspace import materialize

logger = logging.getLogger(__name__)


def write_initial_snapshot(
    source_df: DataFrame, spec: TableSpec, ts_ms: int, log_path: str
) -> bool:
    """Initialize a log with one event per source row, unless it already has a complete snapshot.

    Returns whether a snapshot was written. An interrupted snapshot is retried in full; at worst
    this produces duplicate events, which replication ignores.
    """
    marker = Location(source_df.sparkSession, f"{log_path}/_SNAPSHOT_COMPLETE")
    if marker.exists():
        logger.info("%s: keeping the snapshot of %s", spec.name, marker.read_text())
        return False
    append_as_batch(build_snapshot_events(source_df, spec, ts_ms), log_path)
    marker.create_text(str(ts_ms))
    return True


def append_dump_changes(
    old_df: DataFrame, new_df: DataFrame, spec: TableSpec, ts_ms: int, log_path: str
) -> None:
    """Append the changes between two dumps to a log, using the newer dump's timestamp."""
    append_as_batch(capture_changes(old_df, new_df, spec, ts_ms), log_path)


def resnapshot_mismatched_ranges(
    source_df: DataFrame,
    log_df: DataFrame,
    spec: TableSpec,
    ts_ms: int,
    log_path: str,
    range_width: int,
) -> None:
    """Re-snapshot only the ranges of ``range_width`` keys in which a log differs from a dump.

    Source rows in those ranges become snapshot events, and rows found only in the log become
    deletes. These events are ordered last within the dump's timestamp ``ts_ms``, so they supersede
    changes from before the dump and never overwrite later ones.
    """
    key = spec.single_key
    changes_df = flatten(log_df, spec, convert=False).filter(F.col("ts_ms") <= ts_ms)
    ranges_df = compare_key_ranges(
        cast_to_log_types(source_df, spec), changes_df, spec, range_width
    )
    mismatched_df = materialize(
        ranges_df.filter(~F.col("in_sync")).select("range_start"), "drifted_ranges"
    )

    snapshot_df = build_snapshot_events(
        filter_key_ranges(source_df, key, mismatched_df, range_width), spec, ts_ms
    )
    replayed_df = filter_key_ranges(
        get_current_rows(changes_df, [key]), key, mismatched_df, range_width
    )
    deletes_df = build_delete_events(
        replayed_df.join(source_df, key, "left_anti"), spec, ts_ms
    )
    append_as_batch(snapshot_df.union(deletes_df), log_path, after=_end_of(log_df))


def append_rollback_events(
    log_df: DataFrame, spec: TableSpec, batch_id: int, log_path: str
) -> None:
    """Append compensating events that restore a table to its state after ``batch_id``.

    The events are timestamped just after the log's latest change, so every replica consuming the
    log also rolls back, and the reverted changes remain in the history.
    """
    changes_df = flatten(log_df, spec, convert=False)
    max_ts_ms = changes_df.agg(high_water("ts_ms")).first()[0]
    inverse_df = net_changes(changes_df, spec, batch_id).select(
        F.col("new").cast(spec.image_schema).alias("before"),
        F.col("old").cast(spec.image_schema).alias("after"),
    )
    append_as_batch(
        build_change_events(inverse_df, spec, max_ts_ms + 1),
        log_path,
        after=_end_of(log_df),
    )


def _end_of(log_df: DataFrame) -> tuple[int, int]:
    return tuple(log_df.agg(high_water("batch_id"), high_water("seq")).first())
