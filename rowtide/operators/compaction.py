"""Compaction and deduplication for change logs, topics and replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.envelopes import filter_valid_events
from rowtide.operators.latest import LOG_ORDER, latest_with_count
from rowtide.spec import TableSpec


def compact_log(log: DataFrame, spec: TableSpec, horizon_ms: int) -> DataFrame:
    """Compact a change log so that every state at or after ``horizon_ms`` can still be rebuilt.

    Before the horizon, only the latest event per key is retained. This includes deletes, which are
    needed to supersede late-arriving events. ``folded`` counts the older events dropped for that
    key. Invalid events and duplicates are also removed.
    """
    log = log.drop("folded")
    events = filter_valid_events(log, spec)
    is_before_horizon = F.col("ts_ms") < horizon_ms
    compacted = latest_with_count(
        events.filter(is_before_horizon), spec.key, LOG_ORDER, "events"
    )
    recent = events.filter(~is_before_horizon).select(*log.columns).distinct()
    return compacted.select(
        *log.columns, (F.col("events") - 1).alias("folded")
    ).unionByName(recent.withColumn("folded", F.lit(0)))


def compact_records(records: DataFrame) -> DataFrame:
    """Return the latest record per key in each topic partition, unless it is a tombstone.

    ``superseded`` counts the key's earlier records. Records with a null key are dropped.
    """
    keyed = records.filter(F.isnotnull("record_key"))
    latest = latest_with_count(
        keyed, ["topic", "partition_no", "record_key"], ["offset_no"], "seen"
    )
    return latest.filter(F.isnotnull("record_value")).select(
        *records.columns, (F.col("seen") - 1).alias("superseded")
    )


def deduplicate_by_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the most recently updated row per key, with the key's row count as ``copies``.

    Ties are broken by the greatest payload, so the result does not depend on input order.
    """
    latest_row = F.max(F.struct("last_updated", *spec.payload))
    return (
        df.groupBy(*spec.key)
        .agg(latest_row.alias("row"), F.count("*").alias("copies"))
        .select(*spec.key, "row.*", "copies")
        .select(*spec.columns, "last_updated", "copies")
    )
