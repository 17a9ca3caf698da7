"""Epoch-millisecond arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class PartitionPeriod(NamedTuple):
    """A time partitioning scheme: the partition column name and the duration of each partition."""

    folder: str
    ms: int

    def start(self, ts_ms: Column) -> Column:
        """Derive the partition column from epoch ms, without overflowing on the minimum bigint."""
        return F.coalesce(
            F.try_subtract(ts_ms, F.pmod(ts_ms, F.lit(self.ms))), ts_ms
        ).alias(self.folder)

    def starts_in(self, df: DataFrame, column: str) -> list[int | None]:
        """Collect the distinct partition values for the timestamps in ``column``."""
        return [
            row[0] for row in df.select(self.start(F.col(column))).distinct().collect()
        ]


HOURS = PartitionPeriod("hour_start_ms", HOUR_MS)
DAYS = PartitionPeriod("day_start_ms", DAY_MS)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def epoch_ms(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch ms. Naive datetimes are rejected as ambiguous."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return to_millis(timestamp - _EPOCH)


def cutoff_ms(now: datetime, lookback: timedelta) -> int:
    """Return ``now - lookback`` in epoch milliseconds, rounded down to whole seconds."""
    return (epoch_ms(now) - to_millis(lookback)) // 1000 * 1000


def floor_to(value: Column, step: int) -> Column:
    """Round an integer to a multiple of ``step``, toward negative infinity."""
    return value - F.pmod(value, F.lit(step))


def utc_date(ts_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(ts_ms / DAY_MS).try_cast("int"))
