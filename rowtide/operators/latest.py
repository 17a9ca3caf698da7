"""Core replication logic: derive each key's current row from its latest change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key's changes are ordered by timestamp, with ties broken by position in the feed.
LOG_ORDER = ("ts_ms", "seq")

# Sentinel that sorts after every real position, for rows that reflect all changes at their ts_ms.
LAST_POSITION = 2**63 - 1


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest row for each key by ``order``, treating nulls as lowest.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most one row
    per key and hot keys do not cause skew.
    """
    latest_first = Window.partitionBy(*key).orderBy(*[F.desc(name) for name in order])
    ranked = df.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def latest_with_count(
    df: DataFrame, key: Sequence[str], order: Sequence[str], count: str
) -> DataFrame:
    """Return each key's latest row and its deduplicated row count in the column named by ``count``.

    Rows of a key are duplicates if they match on the last ``order`` column. The count is computed
    separately from just those columns, so the pre-shuffle rank limit still applies to wide rows.
    """
    counts = df.groupBy(*key).agg(F.count_distinct(order[-1]).alias(count))
    return latest_per_key(df, key, order).join(counts, list(key))


def get_current_rows(
    changes: DataFrame, key: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the table state after applying ``changes``.

    Deletes are filtered out after ranking so that older versions of a deleted row do not reappear.
    """
    return latest_per_key(changes, key, order).filter(F.col("op") != "d")


def changes_since(changes: DataFrame, bookmark_ms: int) -> DataFrame:
    """Return the changes made strictly after the bookmark."""
    return changes.filter(F.col("ts_ms") > bookmark_ms)


def filter_through_batch(events: DataFrame, batch_id: int | None) -> DataFrame:
    """Return events landed up to and including ``batch_id``, or all events if it is None.

    Events with a null batch ID are treated as preceding every batch.
    """
    if batch_id is None:
        return events
    return events.filter(F.isnull("batch_id") | (F.col("batch_id") <= batch_id))


def get_snapshot_before(
    changes: DataFrame, key: Sequence[str], cutoff_ms: int
) -> DataFrame:
    """Return the source table's state just before ``cutoff_ms``, regardless of arrival time."""
    return get_current_rows(changes.filter(F.col("ts_ms") < cutoff_ms), key)


def drop_stale_changes(
    change_set: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Drop changes whose key already has an equally recent or newer row in ``target``.

    Two joins are used instead of one anti-join so that neither build side is larger than the
    change set. When that is small enough to broadcast, ``target`` is scanned but not shuffled.
    """
    incoming = change_set.select(*key, F.struct(*order).alias("_incoming"))
    stale = (
        target.select(*key, F.struct(*order).alias("_stored"))
        .join(incoming, list(key))
        .filter(F.col("_stored") >= F.col("_incoming"))
    )
    return change_set.join(stale, list(key), "left_anti")
