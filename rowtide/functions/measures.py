"""Aggregate and row ID expressions shared by all jobs and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def high_water(column: Column | str) -> Column:
    """Return the maximum non-null value, or 0 if there is none."""
    return F.coalesce(F.max(column), F.lit(0))


def line_totals(quantity_col: str = "quantity") -> list[Column]:
    """Return the ``lines`` and ``total_quantity`` aggregates for a group of sale lines."""
    return [F.count("*").alias("lines"), total(quantity_col).alias("total_quantity")]


def unique_row_id() -> Column:
    """Generate unique, non-negative row IDs without a shuffle. The IDs may have gaps.

    The partition ID occupies the low 22 bits, so a high partition count does not exhaust the range.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return F.shiftleft(row_index, 22) + F.spark_partition_id()
