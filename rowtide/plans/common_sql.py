"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define a simple reference query for each plan with its default arguments, over
views named after the dataset's tables. They share no logic with the plans that they validate.
"""

from __future__ import annotations

from collections.abc import Callable

from rowtide.sales import SALES, SALES_TOPIC

COLUMNS = list(SALES.columns)
PAYLOAD = SALES.payload
ROW = ", ".join(COLUMNS)
WIDE_INTEGERS = ("quantity", "year", "month", "day")


def typed_row_sql(source_expr: Callable[[str], str]) -> str:
    """Build a select list that casts each sales column's source expression to its replica type."""

    def cast_column(name: str) -> str:
        if name in WIDE_INTEGERS:
            return f"TRY_CAST({source_expr(name)} AS BIGINT)"
        if name.endswith("_masked"):
            return f"trim({source_expr(name)}, ' ')"
        if name == "m_date":
            return f"CAST(epoch_ms({source_expr(name)}) AS DATE)"
        return source_expr(name)

    return ", ".join(f'{cast_column(name)} AS "{name}"' for name in COLUMNS)


def dumped(name: str) -> str:
    """Return SQL that converts a dump column to its change event representation."""
    return (
        "CAST(floor(epoch_us(m_date) / 1000) AS BIGINT)" if name == "m_date" else name
    )


def spread(*images: str) -> str:
    """Build a select list that flattens row images into columns such as ``after_quantity``."""
    return ", ".join(
        f"{image}.{name} AS {image}_{name}" for image in images for name in COLUMNS
    )


def change_ctes_sql(envelope_table: str) -> str:
    """Build the CTEs ``events`` (valid, with their ``image``) and ``changes`` (flat and typed)."""
    return f"""
    events AS (
        SELECT *, image.ID AS id
        FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM {envelope_table})
        WHERE op IN ('c', 'u', 'd', 'r') AND ts_ms IS NOT NULL AND image.ID IS NOT NULL),
    changes AS (
        SELECT {typed_row_sql("image.{}".format)}, * EXCLUDE (before, after, image, id) FROM events)"""


def latest_changes_sql(
    source: str = "changes", order: str = "ts_ms DESC, seq DESC"
) -> str:
    """Select the latest change per key from ``source``, a table with an optional ``WHERE``."""
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1)"


def live(source: str = "changes", order: str = "ts_ms DESC, seq DESC") -> str:
    """Select the latest change per key, excluding keys whose latest change is a delete."""
    return f"(FROM {latest_changes_sql(source, order)} WHERE op <> 'd')"


def total(expr: str) -> str:
    """Return SQL for a bigint sum that defaults to 0 when there are no values."""
    return f"CAST(coalesce(sum({expr}), 0) AS BIGINT)"


LOG_CTES = change_ctes_sql("change_log")
DUMPED_IMAGE = (
    "{" + ", ".join(f"'{name.upper()}': {dumped(name)}" for name in COLUMNS) + "}"
)
TYPED_DUMP = typed_row_sql(dumped)

# Deduplicated topic records. ``body`` is the record value if it is a JSON object, otherwise null.
RECORDS_CTE = """
    records AS (
        SELECT *, CASE WHEN json_valid(text) THEN
                      CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
        FROM (SELECT DISTINCT *, try(decode(record_value)) AS text FROM topic_records))"""

_IMAGE_TYPES = ", ".join(
    f'"{f.name}": "{f.dataType.simpleString()}"' for f in SALES.image_schema
)

# Decoded events from the sales topic.
TOPIC_EVENT_CTES = f"""{RECORDS_CTE},
    sent AS (
        SELECT topic, partition_no, offset_no,
               json_transform(body -> 'before', '{{{_IMAGE_TYPES}}}') AS before,
               json_transform(body -> 'after', '{{{_IMAGE_TYPES}}}') AS after,
               body ->> 'op' AS op, CAST(body ->> 'ts_ms' AS BIGINT) AS ts_ms
        FROM records WHERE topic = '{SALES_TOPIC}' AND body IS NOT NULL)"""
