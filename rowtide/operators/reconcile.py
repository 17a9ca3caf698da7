"""Reconciliation of a replica or a replayed log against the source table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.text import digest, quote_name, quote_sql_string
from rowtide.functions.times import floor_to
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import LOG_ORDER, get_current_rows, latest_per_key
from rowtide.sources.topic import TOPIC_ORDER
from rowtide.spec import TableSpec
from rowtide.workspace import materialize


def differences(source: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key that differs between the source and the replica.

    Both inputs must use the replica's data types. ``status`` is ``missing``, ``extra``,
    ``duplicated`` or ``changed``. ``changed_columns`` lists the columns in which any of the key's
    ``replica_copies`` differs from the source.

    Mismatched keys are detected by digest, and only those present in both tables are compared
    column by column. If there are few of them, no payload columns are shuffled.
    """
    key = list(spec.key)
    copies = F.col("copies")
    op = F.col("op")
    mismatches = materialize(wrong_keys(source, replica, spec), "wrong_keys")
    update_keys = mismatches.filter(op == "u").select(*key)
    expected = source.join(update_keys, key, "left_semi").select(
        *key, F.struct(*spec.payload).alias("_source")
    )
    diff_exprs = [
        f"if(every({quote_name(name)} <=> _source.{quote_name(name)}), NULL, {quote_sql_string(name)})"
        for name in spec.payload
    ]
    column_diffs = (
        lookup_join(lookup_join(replica, update_keys, key, "left_semi"), expected, key)
        .groupBy(*key)
        .agg(
            F.expr(f"concat_ws(',', {', '.join(diff_exprs)})").alias("changed_columns")
        )
    )
    status = (
        F.when(op == "c", "missing")
        .when(op == "d", "extra")
        .when(copies > 1, "duplicated")
        .otherwise("changed")
    )
    return mismatches.join(column_diffs, key, "left").select(
        *key, status.alias("status"), copies.alias("replica_copies"), "changed_columns"
    )


def wrong_keys(source: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """Return mismatched keys with their replica row count (``copies``) and corrective ``op``.

    Only keys and digests are shuffled, and duplicates are partially aggregated before the shuffle.
    """
    in_source = F.col("in_source")
    copies = F.col("copies")
    op = (
        F.when(copies == 0, "c")
        .when(~in_source, "d")
        .when((copies > 1) | ~F.col("alike"), "u")
    )
    return (
        _select_row_digests(source, spec, F.lit(True).alias("in_source"))
        .union(_select_row_digests(replica, spec, F.lit(False)))
        .groupBy(*spec.key)
        .agg(
            F.count_if(~in_source).alias("copies"),
            F.bool_or(in_source).alias("in_source"),
            (F.min("_digest") == F.max("_digest")).alias("alike"),
        )
        .select(*spec.key, op.alias("op"), copies)
        .filter(F.isnotnull("op"))
    )


def classify_drift_causes(
    source: DataFrame,
    replica: DataFrame,
    log: DataFrame,
    topic: DataFrame,
    spec: TableSpec,
) -> DataFrame:
    """Classify each mismatched key using the flattened changes in ``log`` and ``topic``.

    ``cause`` is ``not_applied`` if the log's latest state matches the source, so a replay fixes
    it; ``not_landed`` if only the topic's does; and ``not_in_feed`` if a new snapshot is needed.
    ``log_ts_ms`` and ``topic_ts_ms`` are the timestamps of the key's latest change on each side.
    """
    key = list(spec.key)
    mismatches = materialize(
        wrong_keys(source, replica, spec).select(*key), "wrong_keys"
    )

    def get_latest_state(
        changes: DataFrame, side: str, order: Sequence[str]
    ) -> DataFrame:
        affected = lookup_join(
            _select_row_digests(changes, spec, "op", *order),
            mismatches,
            key,
            "left_semi",
        )
        row_digest = F.when(F.col("op") != "d", F.col("_digest")).alias(side)
        return latest_per_key(affected, key, order).select(
            *key, row_digest, F.col("ts_ms").alias(f"{side}_ts_ms")
        )

    source_digest = F.col("_digest")
    cause = (
        F.when(source_digest.eqNullSafe(F.col("log")), "not_applied")
        .when(
            F.isnotnull("topic_ts_ms") & source_digest.eqNullSafe(F.col("topic")),
            "not_landed",
        )
        .otherwise("not_in_feed")
    )
    return (
        mismatches.join(
            _select_row_digests(source, spec).join(mismatches, key, "left_semi"),
            key,
            "left",
        )
        .join(get_latest_state(log, "log", LOG_ORDER), key, "left")
        .join(get_latest_state(topic, "topic", TOPIC_ORDER), key, "left")
        .select(*key, cause.alias("cause"), "log_ts_ms", "topic_ts_ms")
    )


def corrections(source: DataFrame, replica: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the change set that brings the replica in sync with the source.

    Returns one row and ``op`` per mismatched key. If there are few mismatches, their rows are
    selected from the source without shuffling it.
    """
    mismatches = materialize(
        wrong_keys(source, replica, spec).drop("copies"), "wrong_keys"
    )
    upserts = source.join(mismatches, list(spec.key)).select(*spec.columns, "op")
    return upserts.unionByName(
        mismatches.filter(F.col("op") == "d"), allowMissingColumns=True
    )


def compare_key_ranges(
    source: DataFrame, changes: DataFrame, spec: TableSpec, width: int
) -> DataFrame:
    """Check whether replaying ``changes`` reproduces the source, per range of ``width`` keys.

    Both inputs must use the same data types. Only keys, log positions and digests are shuffled.
    """
    key = spec.single_key
    replayed = get_current_rows(
        _select_row_digests(changes, spec, "op", *LOG_ORDER), [key]
    )
    return (
        _select_row_digests(source, spec)
        .join(replayed.select(key, F.col("_digest").alias("_replayed")), key, "full")
        .groupBy(floor_to(F.col(key), width).alias("range_start"))
        .agg(
            F.count("_digest").alias("source_rows"),
            F.count("_replayed").alias("log_rows"),
            F.bool_and(F.col("_digest").eqNullSafe(F.col("_replayed"))).alias(
                "in_sync"
            ),
        )
    )


def filter_key_ranges(
    df: DataFrame, key: str, ranges: DataFrame, width: int
) -> DataFrame:
    """Return rows whose key falls in one of the ``ranges`` from ``compare_key_ranges``."""
    return df.join(
        ranges, floor_to(F.col(key), width) == F.col("range_start"), "left_semi"
    )


def _select_row_digests(
    df: DataFrame, spec: TableSpec, *extra_cols: Column | str
) -> DataFrame:
    return df.select(
        *spec.key, digest(F.struct(*spec.payload)).alias("_digest"), *extra_cols
    )
