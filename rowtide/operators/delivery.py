"""Change feed delivery checks: late, duplicate, missing and skipped events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.measures import high_water
from rowtide.functions.text import digest
from rowtide.functions.times import HOUR_MS
from rowtide.operators.envelopes import image_value, is_valid, filter_valid_events
from rowtide.operators.latest import LOG_ORDER
from rowtide.operators.ordered import (
    WindowFrames,
    SlicedWindow,
    max_before,
    previous_row,
)
from rowtide.spec import TableSpec
from rowtide.workspace import materialize

# Deliveries that match on these columns are duplicates of the same change.
CHANGE_IDENTITY_COLUMNS = ("ts_ms", "op", "before", "after")


def compute_batch_counts(
    log: DataFrame, spec: TableSpec, commit_log: DataFrame
) -> DataFrame:
    """Count events per landed or committed batch and flag batches with nothing to merge."""
    valid = is_valid(spec)
    events = log.select(
        "batch_id",
        F.when(valid, F.col("op")).alias("op"),
        F.when(valid, F.col("ts_ms")).alias("ts_ms"),
        *[F.when(valid, image_value(name)).alias(name) for name in spec.key],
    )
    op_by_metric = {
        "inserts": "c",
        "updates": "u",
        "deletes": "d",
        "snapshot_reads": "r",
    }
    counts = events.groupBy("batch_id").agg(
        F.count("*").alias("landed_rows"),
        F.count("op").alias("valid_rows"),
        *[
            F.count_if(F.col("op") == op).alias(name)
            for name, op in op_by_metric.items()
        ],
        F.count_distinct(*spec.key).alias("changed_ids"),
        high_water("ts_ms").alias("max_ts_ms"),
    )
    commits = commit_log.select("batch_id", F.lit(True).alias("has_commit"))
    return (
        counts.join(commits, "batch_id", "full")
        .fillna(0)
        .withColumns(
            {
                "skipped": F.col("valid_rows") == 0,
                "committed": F.isnotnull("has_commit"),
            }
        )
        .drop("has_commit")
    )


def find_duplicate_deliveries(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return changes delivered more than once, with counts of ``copies`` and distinct ``sends``."""
    return (
        filter_valid_events(log, spec)
        .groupBy(*spec.key, "op", "ts_ms", digest(F.struct("before", "after")))
        .agg(
            F.min("seq").alias("first_seq"),
            F.count("*").alias("copies"),
            F.count_distinct("seq").alias("sends"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_seq",
            *spec.key,
            "op",
            "ts_ms",
            "copies",
            "sends",
            "first_batch",
            "last_batch",
        )
    )


def find_late_events(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return events that arrived after an event with a later event time.

    ``late_by_ms`` is how far the event is behind ``high_water_ms``, the maximum event time seen
    before it. ``superseded`` is true if a later change for the same key had already arrived.
    """
    events = changes.select("seq", "batch_id", *key, "op", "ts_ms").distinct()
    events = materialize(events, "arrivals")
    ts_ms = F.col("ts_ms")

    def find_late_per_group(group_cols: Sequence[str]) -> DataFrame:
        arrival_window = SlicedWindow.fit(events, group_cols, ["seq"])
        annotated = arrival_window.annotate(events, high_water_ms=max_before(ts_ms))
        return annotated.filter(ts_ms < F.col("high_water_ms"))

    superseded = find_late_per_group(key).select("seq", F.lit(True).alias("superseded"))
    return (
        find_late_per_group([])
        .withColumn("late_by_ms", F.col("high_water_ms") - ts_ms)
        .join(superseded, "seq", "left")
        .fillna({"superseded": False})
    )


def find_keys_missed_by_bookmark(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find keys whose latest change is skipped by a timestamp bookmark advanced after each batch.

    Returns that change's ``op``, ``ts_ms`` and ``batch_id``, plus ``taken_ts_ms``, the timestamp
    of the latest change that was processed.
    """
    processed_ts = F.when(F.col("ts_ms") > F.col("bookmark"), F.col("ts_ms"))
    return (
        _with_bookmark(changes)
        .groupBy(*key)
        .agg(
            F.max(F.struct(*LOG_ORDER, "op", "batch_id")).alias("newest"),
            F.max(processed_ts).alias("taken_ts_ms"),
        )
        .filter(~F.col("taken_ts_ms").eqNullSafe(F.col("newest.ts_ms")))
        .select(*key, "newest.op", "newest.ts_ms", "newest.batch_id", "taken_ts_ms")
    )


def compute_lookback_losses(
    changes: DataFrame, key: Sequence[str], hours: Sequence[int]
) -> DataFrame:
    """Compute what a job that runs after each batch would miss for each lookback in ``hours``.

    ``skipped_rows`` counts deliveries that are never processed, including duplicates.
    ``stale_ids`` counts keys whose latest change is skipped. All lookbacks share one shuffle.
    """
    ts_ms = F.col("ts_ms")
    outcomes = []
    for lookback in hours:
        is_processed = ts_ms > F.col("bookmark") - lookback * HOUR_MS
        outcomes.append(
            F.struct(
                F.lit(lookback).alias("lookback_hours"),
                F.count_if(~is_processed).alias("skipped"),
                F.max(F.when(is_processed, ts_ms))
                .eqNullSafe(F.max(ts_ms))
                .alias("is_current"),
            )
        )
    return (
        _with_bookmark(changes)
        .groupBy(*key)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
        .groupBy("lookback_hours")
        .agg(
            F.sum("skipped").alias("skipped_rows"),
            F.count_if(~F.col("is_current")).alias("stale_ids"),
        )
    )


def find_continuity_errors(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return events inconsistent with the key's previous event, which suggests missing changes.

    ``problem`` is ``no_row`` for an update or delete of a nonexistent row, ``already_present``
    for an insert of an existing row, and ``before_differs`` when the before image does not match
    the previous event's after image.
    """
    digests = {image: digest(image) for image in ("before", "after")}
    deliveries = filter_valid_events(log, spec).withColumns(digests)
    events = deliveries.groupBy(*spec.key, *CHANGE_IDENTITY_COLUMNS).agg(
        F.min("seq").alias("seq")
    )
    with_previous = SlicedWindow.fit(deliveries, spec.key, LOG_ORDER).annotate(
        events, previous=previous_row("seq", "op", "after")
    )
    op, before = F.col("op"), F.col("before")
    row_exists = F.coalesce(F.col("previous.op") != "d", F.lit(False))
    before_differs = before.isNotNull() & ~before.eqNullSafe(F.col("previous.after"))
    problem = (
        F.when((op == "c") & row_exists, "already_present")
        .when(op.isin("u", "d") & ~row_exists, "no_row")
        .when(op.isin("u", "d") & before_differs, "before_differs")
    )
    return with_previous.select(
        "seq",
        *spec.key,
        "op",
        "ts_ms",
        problem.alias("problem"),
        F.col("previous.seq").alias("previous_seq"),
    ).filter(F.isnotnull("problem"))


def _with_bookmark(changes: DataFrame) -> DataFrame:
    """Add ``bookmark``, the maximum ``ts_ms`` of all earlier batches, starting at 0."""
    # The unpartitioned window is safe here: its input has one row per batch.
    previous_max_ts = F.max("newest").over(WindowFrames([], ["batch_id"]).before)
    bookmarks = (
        changes.groupBy("batch_id")
        .agg(F.max("ts_ms").alias("newest"))
        .select("batch_id", F.greatest(previous_max_ts, F.lit(0)).alias("bookmark"))
    )
    return changes.join(materialize(bookmarks, "bookmarks"), "batch_id")
