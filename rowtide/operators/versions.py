"""Row history and point-in-time table queries over flattened change events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from rowtide.functions.measures import total
from rowtide.functions.text import quote_name, quote_sql_string
from rowtide.operators.envelopes import filter_valid_events
from rowtide.operators.latest import LOG_ORDER, filter_through_batch, latest_per_key
from rowtide.operators.ordered import (
    WindowFrames,
    SlicedWindow,
    max_before,
    min_after,
    sum_after,
)
from rowtide.spec import TableSpec
from rowtide.workspace import materialize


def version_intervals(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each change with its validity interval, ``[ts_ms, valid_to_ms)``.

    Only the last change per key and millisecond is kept, which removes duplicates and zero-length
    versions. ``closed_by`` and ``closing_seq`` identify the change that ended the interval and are
    null for a key's latest version. Deletes are retained as intervals with no live row.
    """
    window = SlicedWindow.fit(changes, key, LOG_ORDER)
    if window.crowded:
        # Duplicates of one change cannot be split across slices, so deduplicate first to limit skew.
        changes = latest_per_key(changes, [*key, "ts_ms"], ["seq"])
    # Over later changes, this struct's minimum is the last change in the earliest millisecond.
    successor = F.struct("ts_ms", F.bitwise_not("seq").alias("not_seq"), "op")
    return (
        window.annotate(changes, _next=min_after(successor))
        .withColumns(
            {"valid_to_ms": F.col("_next.ts_ms"), "closed_by": F.col("_next.op")}
        )
        .withColumn("closing_seq", F.bitwise_not("_next.not_seq"))
        .filter(~F.col("valid_to_ms").eqNullSafe(F.col("ts_ms")))
        .drop("_next")
    )


def changes_as_of(
    probes: DataFrame, timestamp_col: str, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """As-of join each distinct probe to its key's latest change at or before ``timestamp_col``.

    Adds that change's ``seq``, ``op`` and ``ts_ms``, and a ``later_events`` count. Probes and
    changes are unioned and sorted to avoid joining each probe to every change for its key.
    """
    timed_probes = probes.dropna(subset=timestamp_col).withColumn(
        "ts_ms", F.unix_millis(timestamp_col)
    )
    timeline = changes.select(*key, *LOG_ORDER, "op").unionByName(
        timed_probes, allowMissingColumns=True
    )
    timeline = materialize(timeline.distinct(), "timeline")
    # Changes have a null probe timestamp, so they sort before probes in the same millisecond.
    is_change = F.isnull(timestamp_col)
    annotated = SlicedWindow.fit(
        timeline, key, ["ts_ms", timestamp_col, "seq"]
    ).annotate(
        timeline,
        current=max_before(F.when(is_change, F.struct(*LOG_ORDER, "op"))),
        later_events=sum_after(is_change.cast("long")),
    )
    return annotated.filter(~is_change).select(
        *probes.columns, "current.seq", "current.op", "current.ts_ms", "later_events"
    )


def get_deleted_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each currently deleted key's last image, with ``deleted_ms`` and ``first_seen_ms``.

    Only deletes are shuffled with their row images; other changes contribute just their position.
    """
    is_delete = F.col("op") == "d"
    position = F.struct(*LOG_ORDER)
    key_lifetimes = (
        changes.filter(~is_delete)
        .groupBy(*key)
        .agg(F.min("ts_ms").alias("first_seen_ms"), F.max(position).alias("last_seen"))
    )
    return (
        latest_per_key(changes.filter(is_delete), key)
        .join(key_lifetimes, list(key), "left")
        .filter(F.isnull("last_seen") | (F.col("last_seen") < position))
        .withColumnRenamed("ts_ms", "deleted_ms")
        .drop("last_seen")
    )


def column_changes(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per update and changed column, with ``old_value`` and ``new_value`` as text.

    Redelivered updates are deduplicated, keeping the lowest ``seq``.
    """
    updates = (
        filter_valid_events(
            log.filter((F.col("op") == "u") & F.isnotnull("before")), spec
        )
        .groupBy(*spec.key, "ts_ms", "before", "after")
        .agg(F.min("seq").alias("seq"))
    )
    diff_exprs = []
    for name in spec.payload:
        old, new = (
            f"{image}.{quote_name(name.upper())}" for image in ("before", "after")
        )
        data_type = spec.columns[name].log
        diff_exprs.append(
            f"if({old} <=> {new}, NULL, struct({quote_sql_string(name)} AS column_name, "
            f"{_cast_to_text_sql(old, data_type)} AS old_value, {_cast_to_text_sql(new, data_type)} AS new_value))"
        )
    exploded_diffs = F.inline(F.expr(f"array({', '.join(diff_exprs)})"))
    return updates.select("seq", *spec.key, "ts_ms", exploded_diffs).filter(
        F.isnotnull("column_name")
    )


def net_changes(
    changes: DataFrame, spec: TableSpec, old_batch: int, new_batch: int | None = None
) -> DataFrame:
    """The keys whose row differs between two versions, with its ``old`` and ``new`` values.

    Either struct is null where the key has no live row. ``change_type`` is ``insert``,
    ``update`` or ``delete``. Changes that cancel out give no row. The new version is by default
    the latest.
    """
    if new_batch is not None and old_batch > new_batch:
        raise ValueError(f"batch {old_batch} comes after batch {new_batch}")

    def get_latest_state(events: DataFrame, name: str) -> DataFrame:
        return latest_per_key(events, spec.key).select(
            *spec.key,
            F.struct(*LOG_ORDER).alias(f"{name}_position"),
            F.when(F.col("op") != "d", F.struct(*spec.columns)).alias(name),
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        get_latest_state(
            filter_through_batch(changes, new_batch).filter(
                F.col("batch_id") > old_batch
            ),
            "new",
        )
        .join(
            get_latest_state(filter_through_batch(changes, old_batch), "old"),
            list(spec.key),
            "left",
        )
        .filter(
            F.isnull("old_position") | (F.col("new_position") > F.col("old_position"))
        )
        .filter(~old.eqNullSafe(new))
        .select(change_type.alias("change_type"), old, new)
    )


def latest_per_key_by_scope(
    changes: DataFrame, key: Sequence[str], columns: Sequence[str], **scopes: Column
) -> DataFrame:
    """Return the latest change per key for each scope, using one scan and one shuffle.

    Each scope is a named predicate. It produces a struct of the latest matching change's position,
    ``op`` and ``columns``, or null if no change matches.
    """
    change = F.struct(*LOG_ORDER, "op", *columns)
    return changes.groupBy(*key).agg(
        *[F.max(F.when(scope, change)).alias(name) for name, scope in scopes.items()]
    )


def diff_source_and_replica_at(
    changes: DataFrame, key: Sequence[str], commit_log: DataFrame, as_of_ms: int
) -> DataFrame:
    """Return the keys whose replica state differs from their source state at ``as_of_ms``."""
    committed = commit_log.filter(
        F.col("committed_at") <= F.timestamp_millis(F.lit(as_of_ms))
    )
    last_committed_batch = committed.agg(F.max("batch_id")).first()[0]
    has_occurred = F.col("ts_ms") < as_of_ms
    is_visible = F.col("batch_id") <= F.lit(last_committed_batch)
    latest_changes = latest_per_key_by_scope(
        changes.filter(has_occurred | is_visible),
        key,
        [],
        actual=has_occurred,
        served=is_visible,
    )
    in_source = _is_live("actual")
    in_replica = _is_live("served")
    status = (
        F.when(in_source & ~in_replica, "not_yet_visible")
        .when(in_replica & ~in_source, "only_served")
        .when(
            in_source & (F.col("actual.ts_ms") != F.col("served.ts_ms")),
            "other_version",
        )
    )
    return latest_changes.select(
        *key,
        status.alias("status"),
        F.col("actual.ts_ms").alias("true_ts_ms"),
        F.col("served.ts_ms").alias("served_ts_ms"),
    ).filter(F.isnotnull("status"))


def size_timeline(
    changes: DataFrame, key: Sequence[str], commit_log: DataFrame, measure: str
) -> DataFrame:
    """Compute the table's ``live_rows``, ``total_<measure>`` and ``row_change`` at every commit.

    To avoid rebuilding each version, this computes every batch's delta from each key's previous
    state and takes a running sum of the deltas. Both windows hold at most one row per batch in
    each partition, regardless of how many events a key or the log has.
    """
    is_live = F.col("op") != "d"
    state = F.struct(
        *LOG_ORDER,
        is_live.cast("long").alias("rows"),
        F.zeroifnull(F.when(is_live, F.col(measure))).alias("amount"),
    )
    batch_states = changes.groupBy(*key, "batch_id").agg(F.max(state).alias("new"))
    key_deltas = (
        batch_states.withColumn(
            "old", F.max("new").over(WindowFrames(key, ["batch_id"]).before)
        )
        .filter(F.isnull("old") | (F.col("new") > F.col("old")))
        .select(
            "batch_id",
            (F.col("new.rows") - F.zeroifnull("old.rows")).alias("rows"),
            (F.col("new.amount") - F.zeroifnull("old.amount")).alias("amount"),
        )
    )
    batch_deltas = (
        key_deltas.unionByName(
            commit_log.select("batch_id", "committed_at"), allowMissingColumns=True
        )
        .groupBy("batch_id")
        .agg(
            F.max("committed_at").alias("committed_at"),
            total("rows").alias("rows"),
            total("amount").alias("amount"),
        )
    )
    batch_window = Window.orderBy("batch_id")
    return (
        batch_deltas.select(
            "batch_id",
            "committed_at",
            F.sum("rows").over(batch_window).alias("live_rows"),
            F.sum("amount").over(batch_window).alias(f"total_{measure}"),
        )
        .filter(F.isnotnull("committed_at"))
        .withColumn(
            "row_change",
            F.col("live_rows") - F.lag("live_rows", 1, 0).over(batch_window),
        )
    )


def _is_live(change_col: str) -> Column:
    return F.coalesce(F.col(change_col)["op"] != "d", F.lit(False))


def _cast_to_text_sql(value: str, data_type: DataType) -> str:
    """Build SQL to format a value as text. Decimals keep their full scale, with no exponent."""
    if isinstance(data_type, DecimalType) and data_type.scale:
        return f"format_number({value}, '0.{'0' * data_type.scale}')"
    return f"CAST({value} AS STRING)"
