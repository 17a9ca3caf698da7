"""Validation and flattening of change events.

An event's *image* is the row it affects: ``before`` for a delete, ``after`` otherwise.
Images are selected field by field, never as whole structs, so that nested column pruning lets
Spark read only the Parquet columns a query uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.conversions import WIDE_INTEGER
from rowtide.functions.text import quote_name
from rowtide.spec import TableSpec

# Insert, update, delete and snapshot read.
OPS = ("c", "u", "d", "r")


def image_value(column: str) -> Column:
    """Return a column of the event's image, keeping its log data type."""
    return F.expr(_image_field_sql(column))


def is_valid(spec: TableSpec) -> Column:
    """Return a predicate for events with a known operation, a timestamp and no null key columns."""
    return F.col("op").isin(*OPS) & F.col("ts_ms").isNotNull() & _has_key(spec)


def with_key_columns(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the image's key fields as top-level columns."""
    return log.withColumns({name: image_value(name) for name in spec.key})


def filter_valid_events(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return valid events with their key columns added, without flattening them."""
    return with_key_columns(log.filter(is_valid(spec)), spec)


def flatten(log: DataFrame, spec: TableSpec, *, convert: bool = True) -> DataFrame:
    """Flatten each valid event into its image columns followed by the log's metadata columns.

    Values are converted to the replica's data types unless ``convert`` is false.
    """
    return _flatten_envelopes(
        log.filter(is_valid(spec)), spec, _image_field_sql, convert
    )


def flatten_with_fallback(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Flatten events from a feed whose ``after`` image contains only the changed columns.

    Values missing from ``after`` fall back to ``before``, so an update to null is not detected.
    Only events with a null key or a null operation are dropped.
    """
    flattened = _flatten_envelopes(log, spec, _coalesced_field_sql, convert=True)
    required_cols = map(quote_name, [*spec.key, "op"])
    return flattened.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_cols)
    )


def image_column_exprs(spec: TableSpec, *images: str) -> list[str]:
    """Return SQL expressions that flatten images into columns such as ``after_quantity``."""
    return [
        f"{image}.{quote_name(name.upper())} AS {quote_name(f'{image}_{name}')}"
        for image in images
        for name in spec.columns
    ]


def get_rejected_events(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return events that fail validation, with all their columns and the first matching ``reason``.

    ``dropped`` indicates whether replication skips the event. It is false for an ``overflow``,
    which is still applied, with a null in the overflowing column.
    """
    op = F.col("op")
    no_image = F.when(op == "d", F.isnull("before")).otherwise(F.isnull("after"))
    has_overflow = F.lit(False)
    for name, col_type in spec.columns.items():
        if col_type == WIDE_INTEGER:
            has_overflow |= overflows_bigint(image_value(name))
    reason = (
        F.when(op.isNull(), "null_op")
        .when(~op.isin(*OPS), "unknown_op")
        .when(no_image, "no_image")
        .when(~_has_key(spec), "null_key")
        .when(F.isnull("ts_ms"), "null_time")
        .when(has_overflow, "overflow")
    )
    return (
        log.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .withColumn("dropped", F.col("reason") != "overflow")
    )


def overflows_bigint(value: Column) -> Column:
    """Return a predicate for non-null values that do not fit the replica's bigint type."""
    return value.isNotNull() & value.try_cast("long").isNull()


def _flatten_envelopes(
    log: DataFrame, spec: TableSpec, field_sql: Callable[[str], str], convert: bool
) -> DataFrame:
    image_exprs = [
        f"{col_type.to_replica.format(field_sql(c)) if convert else field_sql(c)} AS {quote_name(c)}"
        for c, col_type in spec.columns.items()
    ]
    metadata_cols = [quote_name(c) for c in log.columns if c not in ("before", "after")]
    return log.selectExpr(*image_exprs, *metadata_cols)


def _has_key(spec: TableSpec) -> Column:
    return F.expr(
        " AND ".join(f"{_image_field_sql(name)} IS NOT NULL" for name in spec.key)
    )


def _image_field_sql(column: str) -> str:
    field = quote_name(column.upper())
    return f"if(op = 'd', before.{field}, after.{field})"


def _coalesced_field_sql(column: str) -> str:
    field = quote_name(column.upper())
    return f"coalesce(after.{field}, before.{field})"
