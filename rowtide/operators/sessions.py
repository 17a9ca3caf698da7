"""Sessionize each key's change events by inactivity gap.

A *span* summarizes consecutive changes to a key with no inactivity gap between them:
``start_ms``, ``end_ms``, ``events`` and ``deletes``. A session is a maximal span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import floor_to


def spans(events: DataFrame, key: Sequence[str], gap_ms: int) -> DataFrame:
    """Pre-aggregate events into one span per key and time bucket of width ``gap_ms``.

    A bucket is too narrow to contain a session boundary. After this step, a hot key's row count
    is bounded by the log's time range rather than by its event count.
    """
    return (
        events.groupBy(*key, floor_to(F.col("ts_ms"), gap_ms).alias("_stretch"))
        .agg(
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
            F.count("*").alias("events"),
            F.count_if(F.col("op") == "d").alias("deletes"),
        )
        .drop("_stretch")
    )


def sessionize_spans(spans_df: DataFrame, key: Sequence[str], gap_ms: int) -> DataFrame:
    """Merge each key's spans into sessions when they overlap or are at most ``gap_ms`` apart."""
    key_window = Window.partitionBy(*key).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("start_ms") - prev_max_end > gap_ms, F.lit(True)
    )
    return (
        spans_df.withColumn("opened_ms", F.when(is_session_start, F.col("start_ms")))
        .withColumn("start_ms", F.max("opened_ms").over(key_window))
        .groupBy(*key, "start_ms")
        .agg(
            F.max("end_ms").alias("end_ms"),
            F.sum("events").alias("events"),
            F.sum("deletes").alias("deletes"),
        )
    )
