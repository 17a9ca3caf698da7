"""Sales trends over time.

Lines are pre-aggregated by day or month, so each window partition has at most one row per calendar
day, regardless of how many lines a provider, category, invoice or buyer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.measures import line_totals, total

_DAYS_PER_WEEK = 7


def compute_monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly quantity per category with month-over-month and year-over-year comparisons."""
    month_window = Window.partitionBy("gd_cat").orderBy(_month_number("sale_month"))
    ytd_window = Window.partitionBy("gd_cat", F.year("sale_month")).orderBy(
        "sale_month"
    )
    quantity_sum = F.sum("total_quantity")
    prior_year_quantity = F.col("previous_year_quantity")
    return (
        lines.filter(F.isnotnull("m_date"))
        .groupBy("gd_cat", F.trunc("m_date", "month").alias("sale_month"))
        .agg(total("quantity").alias("total_quantity"))
        .withColumns(
            {
                "previous_month_quantity": quantity_sum.over(
                    month_window.rangeBetween(-1, -1)
                ),
                "previous_year_quantity": quantity_sum.over(
                    month_window.rangeBetween(-12, -12)
                ),
                "year_to_date": quantity_sum.over(ytd_window),
            }
        )
        .withColumn(
            "year_ratio",
            F.when(
                prior_year_quantity > 0, F.col("total_quantity") / prior_year_quantity
            ),
        )
    )


def compute_daily_moving_totals(lines: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-day and running totals per provider.

    The seven-day distinct invoice count is exact without duplicating lines into seven windows.
    Each invoice emits +1 on every day it has lines and -1 seven days later or on its next active
    day, whichever comes first. The count is the running sum of these deltas.
    """
    day = F.col("day")
    invoice_window = Window.partitionBy("provider", "invoice_id").orderBy("day")
    invoice_delta = F.isnotnull("invoice_id").cast("long")
    zero = F.lit(0).cast("long")
    entry_event = F.struct(day, "lines", "total_quantity", invoice_delta.alias("step"))
    exit_event = F.struct(
        F.col("leaves").alias("day"),
        zero.alias("lines"),
        zero.alias("total_quantity"),
        (-invoice_delta).alias("step"),
    )
    daily_totals = (
        lines.filter(F.isnotnull("m_date"))
        .groupBy("provider", "invoice_id", F.unix_date("m_date").alias("day"))
        .agg(*line_totals())
        .withColumn(
            "leaves", F.least(day + _DAYS_PER_WEEK, F.lead(day).over(invoice_window))
        )
        .select("provider", F.inline(F.array(entry_event, exit_event)))
        .groupBy("provider", "day")
        .agg(*[F.sum(name).alias(name) for name in ("lines", "total_quantity", "step")])
    )
    provider_window = Window.partitionBy("provider").orderBy("day")
    return daily_totals.select(
        "provider",
        F.date_from_unix_date(day).alias("m_date"),
        "lines",
        "total_quantity",
        F.sum("total_quantity")
        .over(provider_window.rangeBetween(1 - _DAYS_PER_WEEK, 0))
        .alias("quantity_7d"),
        F.sum("step").over(provider_window).alias("invoices_7d"),
        F.sum("total_quantity").over(provider_window).alias("running_quantity"),
    ).filter(F.col("lines") > 0)


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase."""
    cohorts = (
        lines.filter((F.col("ncode_masked") != "") & F.isnotnull("m_date"))
        .groupBy("ncode_masked")
        .agg(F.collect_set(F.trunc("m_date", "month")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = _month_number("month") - _month_number("cohort_month")
    # Every buyer is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        cohorts.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_buyers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_size"))
    )


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)
