"""Forecasts of daily quantity per category.

All categories share one curve of trend, yearly seasonality and day-of-week effects, fitted to the
daily totals. Each category's forecast is that curve times a per-category scale factor. The factor
is a recency-weighted mean over the full history, with daily quantities capped to limit the effect
of bulk orders. The same model is used regardless of history length.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.measures import total
from rowtide.workspace import materialize

_DAYS_PER_YEAR = 365.25
# Daily quantity, relative to the curve, is capped at this quantile of the category's days with sales.
_GOOD_DAY = 0.7
# Ridge penalty on trend and seasonality, in days of data. It shrinks both for short histories.
_PENALTY = 10.0


def forecast_by_category(
    lines: DataFrame,
    start_date: date,
    end_date: date,
    horizon: int,
    half_life_days: float = 180,
) -> DataFrame:
    """Forecast the next ``horizon`` days from the lines dated ``start_date`` to ``end_date``.

    Returns ``forecast_quantity``, ``actual_quantity`` and a seasonal naive ``baseline_quantity``
    taken from the same weekday in the last week of history. A day's weight in its category's
    scale factor halves every ``half_life_days``.
    """
    history_days = (end_date - start_date).days + 1
    day, quantity = F.col("day"), F.zeroifnull("sold")
    daily_sales = (
        lines.filter(F.isnotnull("gd_cat"))
        .filter(F.col("m_date").between(start_date, end_date + timedelta(horizon)))
        .groupBy("gd_cat", F.datediff("m_date", F.lit(start_date)).alias("day"))
        .agg(total("quantity").alias("sold"))
    )
    daily_sales = materialize(daily_sales, "daily_sales")
    history = daily_sales.filter(day < history_days)

    totals = np.zeros(history_days)
    for row in history.groupBy("day").agg(F.sum("sold").alias("sold")).collect():
        totals[row.day] = row.sold
    curve = _double_array(_fit_shared_curve(totals, horizon))[day]

    days = F.sequence(F.lit(0), F.lit(history_days + horizon - 1))
    outlier_cap = F.zeroifnull(
        F.percentile(F.when(quantity > 0, quantity / curve), _GOOD_DAY)
    )
    category_caps = history.groupBy("gd_cat").agg(outlier_cap.alias("good_day"))
    date_spine = category_caps.withColumn("day", F.explode(days))
    series = date_spine.join(daily_sales, ["gd_cat", "day"], "left")
    last_week = F.array(
        *[total(F.when(day == history_days - 7 + n, quantity)) for n in range(7)]
    )
    weight = F.pow(F.lit(0.5), (history_days - 1 - day) / half_life_days)
    capped_quantity = F.greatest(F.least(quantity, F.col("good_day") * curve), F.lit(0))
    fitted = (
        series.filter(day < history_days)
        .groupBy("gd_cat")
        .agg(
            (_exact_sum(weight * capped_quantity) / _exact_sum(weight * curve)).alias(
                "factor"
            ),
            last_week.alias("last_week"),
        )
    )
    return (
        series.filter(day >= history_days)
        .join(fitted, "gd_cat")
        .select(
            "gd_cat",
            F.date_add(F.lit(start_date), day).alias("sale_date"),
            quantity.alias("actual_quantity"),
            F.col("last_week")[(day - history_days) % 7].alias("baseline_quantity"),
            (F.col("factor") * curve).alias("forecast_quantity"),
        )
    )


def _fit_shared_curve(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Fit a positive curve to ``totals``, extend it by ``horizon`` days and scale its peak to 1."""
    days = np.arange(len(totals) + horizon)
    years = (days - len(totals) / 2) / _DAYS_PER_YEAR
    trend_season_terms = [years, np.sin(2 * np.pi * years), np.cos(2 * np.pi * years)]
    design = np.column_stack(
        [*trend_season_terms, *(days % 7 == weekday for weekday in range(7))]
    )
    sales_days = np.flatnonzero(totals > 0)
    ridge = np.sqrt(_PENALTY) * np.eye(len(trend_season_terms), design.shape[1])
    targets = np.append(np.log(totals[sales_days]), np.zeros(len(trend_season_terms)))
    coefficients = np.linalg.lstsq(np.vstack([design[sales_days], ridge]), targets)[0]
    fitted = design @ coefficients
    return np.exp(fitted - fitted.max())


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that the result is deterministic regardless of summation order."""
    return F.sum(values.cast("decimal(38, 14)")).cast("double")


def _double_array(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")
