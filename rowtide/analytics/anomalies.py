"""Anomaly detection on hourly change volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import DAY_MS, HOUR_MS, floor_to


def detect_hourly_anomalies(
    changes: DataFrame, key_cols: Sequence[str], threshold: float = 6.0
) -> DataFrame:
    """Score each UTC hour's count of changed keys against the same hour of day across all days.

    ``usual`` is the median and ``spread`` the median absolute deviation, both robust to outliers
    such as bulk corrections. Hours without changes count as 0. Windows run on one row per hour.
    """
    hour = F.col("hour_ms")
    changed_count = F.col("changed_ids")
    active_hours = changes.groupBy(
        floor_to(F.col("ts_ms"), HOUR_MS).alias("hour_ms")
    ).agg(F.count_distinct(*key_cols).alias("changed_ids"))
    gap_end = F.coalesce(F.lead(hour).over(Window.orderBy(hour)) - HOUR_MS, hour)
    all_hours = (
        active_hours.withColumn("until_ms", gap_end)
        .select(
            changed_count, F.posexplode(F.sequence(hour, "until_ms", F.lit(HOUR_MS)))
        )
        .select(
            F.col("col").alias("hour_ms"),
            F.when(F.col("pos") == 0, changed_count).otherwise(0).alias("changed_ids"),
        )
    )
    hour_of_day_window = Window.partitionBy(F.pmod(hour, F.lit(DAY_MS)))
    deviation = changed_count - F.col("usual")
    score = deviation / F.greatest("spread", F.lit(1.0))
    return (
        all_hours.withColumn("usual", F.median(changed_count).over(hour_of_day_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(hour_of_day_window))
        .select(
            F.timestamp_millis(hour).alias("hour_start"),
            changed_count,
            "usual",
            "spread",
            score.alias("score"),
            (F.abs(score) > threshold).alias("unusual"),
        )
    )
