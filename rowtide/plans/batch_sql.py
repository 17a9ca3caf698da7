"""DuckDB reference queries for ``rowtide.plans.batch``."""

from __future__ import annotations

from rowtide.plans.common_sql import (
    LOG_CTES,
    ROW,
    TOPIC_EVENT_CTES,
    TYPED_DUMP,
    change_ctes_sql,
    live,
    total,
    latest_changes_sql,
)


def batch_runs_sql(*landed: int | None, lookback_ms: int = 0) -> str:
    """Build the CTEs that simulate a sequence of batch runs.

    For run n, ``taken_n`` holds the changes it reads, ``applied_n`` all changes applied so far,
    and ``bookmark_n`` the resulting bookmark.
    """
    ctes = [
        LOG_CTES,
        "bookmark_0 AS (SELECT CAST(0 AS BIGINT) AS ts)",
        "applied_0 AS (SELECT *, 0 AS run_no FROM changes WHERE false)",
    ]
    for n, batch_id in enumerate(landed, start=1):
        batch_filter = "true" if batch_id is None else f"batch_id <= {batch_id}"
        ctes += [
            f"""taken_{n} AS MATERIALIZED (
                SELECT *, {n} AS run_no FROM changes
                WHERE {batch_filter} AND ts_ms > (SELECT ts FROM bookmark_{n - 1}) - {lookback_ms})""",
            f"applied_{n} AS (FROM applied_{n - 1} UNION ALL FROM taken_{n})",
            f"bookmark_{n} AS (SELECT greatest(max(ts_ms), 0) AS ts FROM applied_{n})",
        ]
    return ",\n".join(ctes)


_PENDING = f"""{LOG_CTES},
    bookmark AS (
        SELECT coalesce(max(last_ts), 0) AS ts FROM cdc_watermark WHERE table_name = 'customers'),
    pending AS {latest_changes_sql("changes WHERE ts_ms > (SELECT ts FROM bookmark)")}"""

BATCH_SYNC_JOB = f"""
WITH {_PENDING}
SELECT *, coalesce((SELECT max(ts_ms) FROM pending), (SELECT ts FROM bookmark)) AS new_bookmark
FROM (SELECT {ROW} FROM replica_rows WHERE id NOT IN (SELECT id FROM pending)
      UNION ALL
      SELECT {ROW} FROM pending WHERE op <> 'd')
"""

BATCH_SYNC_SCHEDULED_RUNS = f"WITH {batch_runs_sql(96, 192, None, None)}" + " UNION ALL ".join(
    f"""
    SELECT {n} AS run_no, (SELECT ts FROM bookmark_{n - 1}) AS bookmark_before,
           (SELECT ts FROM bookmark_{n}) AS bookmark_after,
           (SELECT count(*) FROM {live(f"taken_{n}")}) AS upserted_ids,
           (SELECT count(*) FROM {latest_changes_sql(f"taken_{n}")} WHERE op = 'd') AS deleted_ids,
           count(*) AS live_rows, {total("quantity")} AS total_quantity
    FROM {live(f"applied_{n}")}""" for n in range(1, 5)
)

BATCH_SYNC_LOOKBACK = f"""
WITH {batch_runs_sql(96, 192, None, lookback_ms=6 * 3_600_000)}
SELECT {ROW}, run_no AS written_in_run FROM {live("applied_3", "ts_ms DESC, seq DESC, run_no")}
"""

BACKFILL_MISSED_CHANGES = f"""
WITH {batch_runs_sql(144, None)}
SELECT {ROW}, op, ts_ms, seq FROM {latest_changes_sql()} WHERE seq NOT IN (SELECT seq FROM applied_2)
"""

CATCH_UP_IN_BOUNDED_RUNS = f"""
WITH RECURSIVE {LOG_CTES},
once AS MATERIALIZED (SELECT DISTINCT seq, id, op, ts_ms FROM events),
runs (run_no, low, high) AS (
    SELECT 0, CAST(0 AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL
    SELECT run_no + 1, high, max(ts_ms)
    FROM (FROM runs JOIN once ON ts_ms > high
          QUALIFY row_number() OVER (ORDER BY ts_ms) <= (SELECT ceil(count(*) / 6) FROM once))
    GROUP BY run_no, high)
SELECT run_no, high AS bookmark_after, count(*) AS events, count(DISTINCT id) AS changed_ids,
       (SELECT count(*) FROM {live("once WHERE ts_ms BETWEEN 1 AND high")}) AS live_rows
FROM runs JOIN once ON ts_ms > low AND ts_ms <= high
GROUP BY run_no, high
"""

BOOTSTRAP_DUMP_PLUS_LOG = f"""
WITH {LOG_CTES}, later AS {latest_changes_sql("changes WHERE ts_ms > 1741305600000")}
SELECT {TYPED_DUMP}, 'dump' AS origin FROM source_prior WHERE id NOT IN (SELECT id FROM later)
UNION ALL
SELECT {ROW}, 'log' FROM later WHERE op <> 'd'
"""

REBUILD_AFTER_OFFSET_RESET = f"""
WITH {TOPIC_EVENT_CTES},
delivered AS (
    SELECT before, after, op, ts_ms, 0 AS hop, 0 AS partition_no, seq FROM change_log
    UNION ALL
    SELECT before, after, op, ts_ms, 1, partition_no, offset_no FROM sent),
{change_ctes_sql("delivered")}
SELECT {ROW}, ts_ms FROM {live(order="ts_ms DESC, hop DESC, partition_no DESC, seq DESC")}
"""

MERGE_UPSERT_STAMPED = f"""
WITH {LOG_CTES}, acting AS (FROM {latest_changes_sql()} WHERE batch_id > 192)
SELECT {ROW}, last_updated, 'kept' AS action
FROM replica_rows WHERE id NOT IN (SELECT id FROM acting)
UNION ALL
SELECT {ROW}, TIMESTAMPTZ '2025-03-13 00:00:00+00',
       CASE WHEN id IN (SELECT id FROM replica_rows) THEN 'updated' ELSE 'inserted' END
FROM acting WHERE op <> 'd'
"""

DELETE_CHANGED_KEYS = f"""
WITH {_PENDING}
SELECT * FROM replica_rows WHERE id NOT IN (SELECT id FROM pending WHERE op IN ('u', 'd'))
"""

APPEND_NEW_IMAGES = f"""
WITH {_PENDING}
SELECT {ROW}, false AS appended FROM replica_rows
UNION ALL
SELECT {ROW}, true FROM pending WHERE op IN ('c', 'u')
"""

ADVANCE_BOOKMARKS = """
WITH stored AS (SELECT table_name, max(last_ts) AS ts, true AS found FROM cdc_watermark GROUP BY 1),
captured AS (
    SELECT lower(table_name) AS table_name, max(ts_ms) AS ts FROM captured_changes
    WHERE schema_name = 'C##DBZUSER' GROUP BY 1)
SELECT table_name, coalesce(stored.ts, 0) AS old_ts, coalesce(captured.ts, 0) AS high_water,
       greatest(old_ts, high_water) AS last_ts, found IS NULL AS inserted
FROM stored FULL JOIN captured USING (table_name)
"""
