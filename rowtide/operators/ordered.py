"""Exact lags, running aggregates and ranks over skewed keys.

A window partitioned by key sorts all of a key's rows in a single task. This module instead
range-partitions the rows of hot keys into slices, evaluates the window within each slice, and
combines the results using one summary row per slice. Other keys use a regular window.

    window = SlicedWindow.fit(changes, key=["id"], order=["ts_ms", "seq"])
    window.annotate(changes, previous=previous_row("op"), seen=sum_before(F.lit(1)))
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowtide.operators.joins import lookup_join

# Smaller slices do not justify the overhead of a separate task.
MIN_SLICE_ROWS = 5_000
_MAX_SLICES = 4_096
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 50

# Broadcast slice summaries if their row count cannot exceed this threshold.
_MAX_BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class WindowFrames:
    """Window specs partitioned by ``group`` and sorted by ``order``."""

    group: Sequence[str]
    order: Sequence[str]

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    @property
    def before(self) -> WindowSpec:
        return self.whole.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def after(self) -> WindowSpec:
        # Reverse the sort order, since Spark recomputes an unbounded following frame for every row.
        descending = Window.partitionBy(*self.group).orderBy(*map(F.desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    Attributes:
        within: Computes the partial result from rows in the same slice.
        summary: Aggregates a slice for use by other slices, given the rows' sort key.
        across: Computes the value carried into a slice from the other slices' summaries.
        combine: Merges the ``within`` and ``across`` results into the final value.
        ignores_ties: Whether the result is independent of other rows with the same sort key.
    """

    within: Callable[[WindowFrames], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowFrames], Column]
    combine: Callable[[Column, Column], Column]
    ignores_ties: bool = False


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Build a measure for a struct of ``columns`` from the key's previous row, or null if none."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda frames: F.lag(row).over(frames.whole),
        summary=lambda order: F.max_by(row, order),
        across=lambda summary, frames: F.lag(summary).over(frames.whole),
        combine=F.coalesce,
    )


def max_before(value: Column) -> WindowMeasure:
    """Build a measure for the maximum ``value`` over the key's preceding rows, or null if none."""
    return WindowMeasure(
        within=lambda frames: F.max(value).over(frames.before),
        summary=lambda order: F.max(value),
        across=lambda summary, frames: F.max(summary).over(frames.before),
        combine=F.greatest,
    )


def min_after(value: Column) -> WindowMeasure:
    """Build a measure for the minimum ``value`` over the key's following rows, or null if none."""
    return WindowMeasure(
        within=lambda frames: F.min(value).over(frames.after),
        summary=lambda order: F.min(value),
        across=lambda summary, frames: F.min(summary).over(frames.after),
        combine=F.least,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Build a measure for the sum of ``value`` over the key's preceding rows, or 0 if none."""
    return WindowMeasure(
        within=lambda frames: F.zeroifnull(F.sum(value).over(frames.before)),
        summary=lambda order: F.sum(value),
        across=lambda summary, frames: F.sum(summary).over(frames.before),
        combine=_add,
    )


def sum_after(value: Column) -> WindowMeasure:
    """Build a measure for the sum of ``value`` over the key's following rows, or 0 if none."""
    return WindowMeasure(
        within=lambda frames: F.zeroifnull(F.sum(value).over(frames.after)),
        summary=lambda order: F.sum(value),
        across=lambda summary, frames: F.sum(summary).over(frames.after),
        combine=_add,
    )


def rank() -> WindowMeasure:
    """Build a measure for the 1-based rank within the key, with gaps after ties, as a bigint."""
    return WindowMeasure(
        within=lambda frames: F.rank().over(frames.whole).cast("long"),
        summary=lambda order: F.count("*"),
        across=lambda summary, frames: F.sum(summary).over(frames.before),
        combine=_add,
        ignores_ties=True,
    )


@dataclass(frozen=True)
class SlicedWindow:
    """Computes window measures per ``key`` sorted by ``order``, or globally if the key is empty.

    A row's *sort key* is its values in the order columns, ascending with nulls first. ``hot``,
    ``cuts`` and ``crowded`` only control how the work is partitioned and never affect the result.

    Attributes:
        hot: Hashes of the hot keys, whose rows are split into slices.
        cuts: Ordered slice boundaries, each the JSON-encoded sort key at which a slice starts.
        crowded: Boundaries with more tied rows than fit in a slice. These rows are split further
            if every measure ignores ties; for other measures, aggregate them beforehand.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    hot: tuple[int, ...] = ()
    cuts: tuple[str, ...] = ()
    crowded: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> SlicedWindow:
        """Detect hot keys and choose slice boundaries from a sample of bounded size.

        ``rows`` may be any cheaper DataFrame with the same distribution as the one to annotate.
        """
        num_rows = rows.count()
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        slices = min(
            num_rows // MIN_SLICE_ROWS, partitions * _SLICES_PER_PARTITION, _MAX_SLICES
        )
        if num_rows == 0 or (key and slices < 2):
            return cls(tuple(key), tuple(order))

        fraction = min(1.0, max(slices, 2) * _SAMPLES_PER_SLICE / num_rows)
        sample_df = rows.select(*key, *order).sample(fraction=fraction, seed=0)
        sample = sample_df.select(
            _key_hash(key), F.to_json(F.struct(*order)), *order
        ).collect()
        sample.sort(key=lambda row: [(value is not None, value) for value in row[2:]])

        key_counts = Counter(key_hash for key_hash, *_ in sample)
        hot = {
            key_hash
            for key_hash, count in key_counts.items()
            if count > _SAMPLES_PER_SLICE
        }
        sort_keys = [sort_key for key_hash, sort_key, *_ in sample if key_hash in hot]
        bounds = Counter(sort_keys[:: _SAMPLES_PER_SLICE // 2])
        tied_bounds = [
            sort_key for sort_key, count in bounds.items() if count > 2 and slices > 1
        ]
        return cls(
            tuple(key),
            tuple(order),
            tuple(sorted(hot)),
            tuple(bounds),
            tuple(tied_bounds),
        )

    def annotate(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        return self.annotate_slices(rows, **measures).drop("slice")

    def annotate_slices(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Like ``annotate``, but keep the ``slice`` ID, which increases with the sort order."""
        if not self.hot:
            frames = WindowFrames(self.key, self.order)
            measure_cols = {
                name: measure.within(frames) for name, measure in measures.items()
            }
            return rows.withColumns({"slice": F.lit(0), **measure_cols})

        is_hot = _key_hash(self.key).isin(*self.hot)
        sliced = self._sliced(rows, is_hot)
        group_cols = [*self.key, "slice"]
        carried = self._carried(sliced.filter(is_hot), measures)
        if (
            len(self.hot) * (len(self.cuts) + len(self.crowded) + 1)
            <= _MAX_BROADCAST_ROWS
        ):
            carried = F.broadcast(carried)

        slice_frames = WindowFrames(group_cols, self.order)
        if self.crowded and all(measure.ignores_ties for measure in measures.values()):
            is_tied_slice = F.col("slice") % 2 == 1
            sliced = sliced.withColumn(
                "_part", F.when(is_tied_slice, F.spark_partition_id())
            )
            slice_frames = WindowFrames([*group_cols, "_part"], self.order)
        partial = sliced.withColumns(
            {name: m.within(slice_frames) for name, m in measures.items()}
        )
        combined = [
            measure.combine(F.col(name), F.col("_carried")[name]).alias(name)
            for name, measure in measures.items()
        ]
        return lookup_join(partial, carried, group_cols, "left").select(
            *rows.columns, "slice", *combined
        )

    def _sliced(self, rows: DataFrame, is_hot: Column) -> DataFrame:
        """Add the ``slice`` ID, which is 0 for keys that are not hot.

        For hot keys it is twice the number of boundaries at or before the row, minus one if the
        row lies on a boundary in ``crowded``.
        """
        bounds_schema = ArrayType(rows.select(*self.order).schema)
        bounds = F.from_json(F.lit(f"[{','.join(self.cuts)}]"), bounds_schema)
        tied_bounds = F.from_json(F.lit(f"[{','.join(self.crowded)}]"), bounds_schema)

        # Unroll the binary search into one projection per step, since lambdas get no codegen.
        sort_key = F.col("_position")
        index = F.col("slice")
        df = rows.withColumns({"_position": F.struct(*self.order), "slice": F.lit(0)})
        for power in reversed(range(len(self.cuts).bit_length())):
            next_index = index + 2**power
            can_advance = F.get(bounds, next_index - 1) <= sort_key
            df = df.withColumn(
                "slice", F.when(can_advance, next_index).otherwise(index)
            )
        slice_id = 2 * index - F.array_contains(tied_bounds, sort_key).cast("int")
        return df.withColumn("slice", F.when(is_hot, slice_id).otherwise(0)).drop(
            "_position"
        )

    def _carried(
        self, sliced: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        """Compute a struct of the measure values carried over from other slices, per key and slice."""
        sort_key = F.struct(*self.order)
        frames = WindowFrames(self.key, ["slice"])
        summaries = sliced.groupBy(*self.key, "slice").agg(
            *[
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        carried_cols = [
            m.across(F.col(name), frames).alias(name) for name, m in measures.items()
        ]
        return summaries.select(
            *self.key, "slice", F.struct(*carried_cols).alias("_carried")
        )


def _key_hash(key: Sequence[str]) -> Column:
    return F.xxhash64(*key) if key else F.lit(0)


def _add(within: Column, across: Column) -> Column:
    return within + F.zeroifnull(across)
