"""Fast estimates from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.analytics.totals import with_grand_total_placeholder
from rowtide.functions.times import utc_date

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that many values and has a 0.8%
# standard error beyond that. Unlike Spark's HLL sketches, it is independent of input order.
_THETA_LG_SIZE = 14

# The relative rank error of approximate quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000

# Each input task builds its own sketches. They are pre-merged in this many groups so that no
# single task has to merge all the sketches for a high-volume day or province.
_MERGE_GROUPS = 256


def estimate_distinct_invoices_and_buyers(lines: DataFrame) -> DataFrame:
    """Estimate distinct invoices and buyers per province, plus a grand total flagged ``is_total``."""
    buyer = F.nullif(F.col("ncode_masked"), F.lit(""))
    weighted_lines = with_grand_total_placeholder(
        lines.withColumn("merge_group", _merge_group())
    )
    partial_sketches = weighted_lines.groupBy("province", "merge_group").agg(
        F.sum("lines").alias("lines"),
        _build_theta_sketch(F.col("invoice_id")).alias("invoices"),
        _build_theta_sketch(buyer).alias("buyers"),
    )
    return (
        partial_sketches.rollup("province")
        .agg(
            (F.grouping("province") == 1).alias("is_total"),
            F.sum("lines").alias("lines"),
            F.theta_sketch_estimate(_union_sketches("invoices")).alias("invoices"),
            F.theta_sketch_estimate(_union_sketches("buyers")).alias("buyers"),
        )
        .filter((F.col("lines") > 0) | F.col("is_total"))
        .select("is_total", "province", "lines", "invoices", "buyers")
    )


def daily_key_sketches(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the ``events`` count and a ``sketch`` of changed keys per UTC ``change_date``."""
    return (
        changes.select(
            utc_date(F.col("ts_ms")).alias("change_date"), _merge_group(), *key_cols
        )
        .groupBy("change_date", "merge_group")
        .agg(
            F.count("*").alias("events"),
            _build_theta_sketch(F.struct(*key_cols)).alias("sketch"),
        )
        .groupBy("change_date")
        .agg(F.sum("events").alias("events"), _union_sketches("sketch").alias("sketch"))
    )


def estimate_changed_keys_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct keys changed in an inclusive date range, using only daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("change_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        F.theta_sketch_estimate(_union_sketches("sketch"))
    ).first()[0]


def estimate_rolling_changed_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative counts of distinct changed keys."""
    # This unpartitioned window only processes one row per day.
    date_window = Window.orderBy(F.unix_date("change_date"))
    return sketches.select(
        "change_date",
        "events",
        F.theta_sketch_estimate("sketch").alias("ids_day"),
        F.theta_sketch_estimate(
            _union_sketches("sketch").over(date_window.rangeBetween(-6, 0))
        ).alias("ids_7d"),
        F.theta_sketch_estimate(_union_sketches("sketch").over(date_window)).alias(
            "ids_so_far"
        ),
    )


def compute_commit_latency(change_log: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Compute change-to-commit latency percentiles in milliseconds per UTC commit date."""
    committed_ms = F.unix_millis("committed_at")
    latency = committed_ms - F.col("ts_ms")
    percentiles = F.percentile_approx(latency, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        change_log.filter(F.col("op").isin("c", "u", "d") & F.isnotnull("ts_ms"))
        .select("seq", "batch_id", "ts_ms")
        .distinct()
        .join(commit_log, "batch_id")
        .groupBy(utc_date(committed_ms).alias("commit_date"))
        .agg(
            F.count("*").alias("events"),
            *[
                percentiles[i].alias(name)
                for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
            ],
            F.max(latency).alias("max_ms"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, dimensions: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each dimension's values that occur in at least ``min_share`` of the rows, in one scan.

    The count error is under ``0.1 * min_share`` of the total row count, so every value at or above
    ``min_share`` is reported, and none below ``0.8 * min_share``.
    """
    # The sketch's error is at most 3.5 / max_tracked of the row count.
    max_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    string_values = df.select(
        _merge_group(), *[F.col(name).cast("string") for name in dimensions]
    )
    unpivoted = string_values.unpivot(
        "merge_group", list(dimensions), "dimension", "value"
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        unpivoted.groupBy("dimension", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
        )
        .groupBy("dimension")
        .agg(F.sum("rows").alias("total_events"), F.expr(top_k_sql).alias("top"))
        .select(
            "dimension", F.inline("top").alias("hot_value", "events"), "total_events"
        )
        .filter(
            F.isnotnull("hot_value")
            & (F.col("events") >= F.col("total_events") * min_share * 0.9)
        )
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _build_theta_sketch(value: Column) -> Column:
    """Build a sketch of distinct non-null values, pre-hashed to support any type and empty strings."""
    return F.theta_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _THETA_LG_SIZE
    )


def _union_sketches(sketch_col: str) -> Column:
    return F.theta_union_agg(sketch_col, _THETA_LG_SIZE)
