"""Replication lag and consumer lag metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import floor_to
from rowtide.operators.joins import lookup_join
from rowtide.operators.ordered import SlicedWindow, previous_row
from rowtide.workspace import materialize

BLOCK_OFFSETS = 4096


def table_lag(captured_changes: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Compute the count and age of captured changes after the bookmark, per ``table_name``.

    ``bookmarks`` must have at most one row per table. A missing bookmark defaults to 0.
    """
    last_ts = F.zeroifnull("last_ts")
    is_pending = F.col("ts_ms") > last_ts
    return (
        lookup_join(captured_changes, bookmarks, ["table_name"], "left")
        .select(
            "table_name",
            last_ts.alias("last_ts"),
            *[
                F.when(is_pending, F.col(name)).alias(name)
                for name in ("seq", "row_key", "ts_ms")
            ],
        )
        .groupBy("table_name", "last_ts")
        .agg(
            F.count_distinct("seq").alias("pending_events"),
            F.count_distinct("row_key").alias("pending_keys"),
            F.min("ts_ms").alias("oldest_pending_ms"),
            F.zeroifnull(F.max("ts_ms") - F.col("last_ts")).alias("behind_ms"),
        )
    )


def consumer_lag(offset_commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the current offset, lag and rewind count per consumer group and partition.

    A group is joined to individual records only in the block containing its current offset. Other
    blocks are pre-aggregated to one row each, so additional groups do not multiply the work.
    """
    partition_cols = ["topic", "partition_no"]
    consumer_cols = ["consumer_group", *partition_cols]
    commits = SlicedWindow.fit(offset_commits, consumer_cols, ["commit_no"]).annotate(
        offset_commits, previous=previous_row("next_offset")
    )
    positions = commits.groupBy(*consumer_cols).agg(
        F.max_by("next_offset", "commit_no").alias("current_offset"),
        F.count_if(F.col("next_offset") < F.col("previous.next_offset")).alias(
            "rewinds"
        ),
    )
    positions = materialize(positions, "positions")

    offset = F.col("offset_no")
    position = F.col("current_offset")
    offsets = records.select(*partition_cols, _block(offset), offset, "appended_at")
    block_stats = offsets.groupBy(*partition_cols, "block").agg(
        F.min(offset).alias("offset_no"),
        F.min("appended_at").alias("appended_at"),
        (F.max(offset) + 1).alias("end_offset"),
    )
    current_block = offsets.join(
        positions.select("*", _block(position)), [*partition_cols, "block"]
    )
    unread_at = F.when(offset >= position, F.col("appended_at"))
    backlog = (
        block_stats.join(positions, partition_cols)
        .unionByName(current_block, allowMissingColumns=True)
        .groupBy(*consumer_cols)
        .agg(
            F.max("end_offset").alias("end_offset"),
            F.min(unread_at).alias("oldest_unread_at"),
        )
    )
    lag = F.col("end_offset") - position
    return positions.join(backlog, consumer_cols, "left").select(
        *consumer_cols,
        "current_offset",
        "end_offset",
        F.when(lag < 0, 0).otherwise(lag).alias("lag_records"),
        "oldest_unread_at",
        "rewinds",
    )


def _block(offset: Column) -> Column:
    return floor_to(offset, BLOCK_OFFSETS).alias("block")
