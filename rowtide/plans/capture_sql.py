"""DuckDB reference queries for ``rowtide.plans.capture``."""

from rowtide.plans.common_sql import (
    COLUMNS,
    DUMPED_IMAGE,
    LOG_CTES,
    ROW,
    TYPED_DUMP,
    WIDE_INTEGERS,
    live,
    spread,
    total,
)
from rowtide.plans.replica_sql import RECONCILE_ID_RANGES

_NOT_TEXT = ("id", "m_date", "latitude", "longitude", *WIDE_INTEGERS)


def _column_profile_sql(name: str) -> str:
    is_text = name not in _NOT_TEXT
    blank_count = f"count(*) FILTER (trim({name}, ' ') = '')" if is_text else "NULL"
    max_length = f"max(length({name}))" if is_text else "NULL"
    overflow_count = f"count(*) FILTER ({name} NOT BETWEEN {-(2**63)} AND {2**63 - 1})"
    return f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
           count(DISTINCT {name}) AS distinct_values, {blank_count} AS blank_rows,
           {max_length} AS max_length,
           {overflow_count if name in WIDE_INTEGERS else "NULL"} AS overflow_rows
    FROM source_now"""


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(map(_column_profile_sql, COLUMNS))

INITIAL_SNAPSHOT_JOB = f"""
SELECT 'r' AS op, 1741305600000 AS ts_ms, false AS has_before, {spread("after")}
FROM (SELECT {DUMPED_IMAGE} AS after FROM source_prior)
"""

_DIFFERENCES = f"""
    differences AS (
        FROM (SELECT id, {DUMPED_IMAGE} AS before, old FROM source_prior old)
        FULL JOIN (SELECT id, {DUMPED_IMAGE} AS after, new FROM source_now new) USING (id)
        WHERE old IS DISTINCT FROM new)"""

SNAPSHOT_DIFF_CAPTURE_JOB = f"""
WITH {_DIFFERENCES}
SELECT id, CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op,
       1741996800000 AS ts_ms, {spread("before", "after")}
FROM differences
"""

RESNAPSHOT_DRIFTED_RANGES = f"""
WITH {LOG_CTES}
SELECT *, 1741305600000 AS ts_ms
FROM (SELECT {TYPED_DUMP}, 'r' AS op FROM source_prior
      UNION ALL
      SELECT {ROW}, 'd' FROM {live("changes WHERE ts_ms <= 1741305600000")}
      WHERE id NOT IN (SELECT id FROM source_prior))
WHERE id - (id % 32 + 32) % 32 IN (
    SELECT range_start FROM ({RECONCILE_ID_RANGES}) WHERE NOT in_sync)
"""

ROUTE_CAPTURED_TABLES = """
SELECT regexp_replace('server1.' || schema_name || '.' || table_name, '[^A-Za-z0-9._-]', '_', 'g')
           AS topic,
       seq, op, ts_ms, row_key
FROM captured_changes
WHERE translate(schema_name || '.' || table_name,
                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'C##DBZUSER.CUSTOMERS'
"""

PARTIAL_IMAGE_FOLD = """
WITH usable AS (
    SELECT DISTINCT * FROM captured_changes
    WHERE op IN ('c', 'u', 'd', 'r') AND row_key IS NOT NULL),
entries AS (
    SELECT *, unnest(logged_cols) AS entry, generate_subscripts(logged_cols, 1) AS place
    FROM usable change
    WHERE op <> 'd' AND NOT EXISTS (
        FROM usable later
        WHERE later.schema_name = change.schema_name AND later.table_name = change.table_name
          AND later.row_key = change.row_key AND later.op <> 'u'
          AND (later.ts_ms, later.seq) > (change.ts_ms, change.seq)))
SELECT schema_name, table_name, row_key, entry.col_name, entry.col_value, seq AS set_seq
FROM entries
WHERE entry.col_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, row_key, entry.col_name
                           ORDER BY ts_ms DESC, seq DESC, place DESC) = 1
"""

SOURCE_TO_DASHBOARD_JOB = f"""
WITH {_DIFFERENCES}
SELECT province, count(*) AS lines,
       count(*) FILTER (id IN (SELECT id FROM differences)) AS changed_lines,
       {total("quantity")} AS total_quantity, min(m_date) AS first_sale, max(m_date) AS last_sale
FROM (SELECT {TYPED_DUMP} FROM source_now)
GROUP BY province
"""
