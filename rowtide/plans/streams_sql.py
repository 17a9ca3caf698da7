"""DuckDB SQL equivalents of the results in ``rowtide.plans.streams``."""

from rowtide.plans.common_sql import (
    LOG_CTES,
    ROW,
    TOPIC_EVENT_CTES,
    change_ctes_sql,
    live,
    total,
    typed_row_sql,
)

# All columns of ``stream_replicate_job`` except ``last_updated``, which is the write timestamp.
CURRENT_REPLICA = f"WITH {LOG_CTES} SELECT {ROW} FROM {live()}"

STREAM_STRICT_MERGE_JOB = f"""
WITH acting AS (
    SELECT {typed_row_sql("coalesce(after.{0}, before.{0})".format)}, op, batch_id
    FROM change_log
    WHERE op IN ('c', 'u', 'd') AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, id
                               ORDER BY ts_ms DESC NULLS LAST, seq DESC) = 1),
judged AS (
    SELECT *, coalesce(arg_max(op, batch_id) FILTER (op <> 'u') OVER earlier = 'c', false) AS stored
    FROM acting
    WINDOW earlier AS (PARTITION BY id ORDER BY batch_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT {ROW}, batch_id AS merged_batch
FROM {live("judged WHERE stored <> (op = 'c')", "batch_id DESC")}
"""

STREAM_TOPIC_SCHEMA_EVOLUTION = f"""
WITH {TOPIC_EVENT_CTES}, {change_ctes_sql("sent")}
SELECT {ROW}, body ->> '$.after.CHANNEL' AS channel,
       TRY_CAST(body ->> '$.after.DISCOUNT_PCT' AS BIGINT) AS discount_pct
FROM {live(order="ts_ms DESC, partition_no DESC, offset_no DESC")}
JOIN records USING (topic, partition_no, offset_no)
"""

STREAM_MULTI_TABLE_FANOUT = """
SELECT table_name, row_key,
       'server1.C__DBZUSER.' || regexp_replace(table_name, '[^A-Za-z0-9._-]', '_', 'g') AS topic,
       op, ts_ms, seq, CAST(coalesce(len(logged_cols), 0) AS INTEGER) AS logged_count
FROM captured_changes
WHERE schema_name = 'C##DBZUSER' AND op IN ('c', 'u', 'd', 'r') AND row_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, row_key ORDER BY ts_ms DESC, seq DESC) = 1
    AND op <> 'd'
"""

STREAM_PROVINCE_TOTALS = f"""
WITH {LOG_CTES}
SELECT province, gd_cat, count(*) AS lines, {total("quantity")} AS total_quantity
FROM {live()}
GROUP BY province, gd_cat
"""

STREAM_VERSION_HISTORY = f"""
WITH {LOG_CTES}
SELECT id, ts_ms AS valid_from_ms, lead(ts_ms) OVER of_row AS valid_to_ms,
       lead(op) OVER of_row AS closed_by, seq, image.QUANTITY AS quantity,
       image.PROVINCE AS province
FROM (FROM events QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY seq DESC) = 1)
WINDOW of_row AS (PARTITION BY id ORDER BY ts_ms)
QUALIFY op <> 'd'
"""

STREAM_DEDUP_EVENTS = f"""
WITH {LOG_CTES}
SELECT id, op, ts_ms, before.QUANTITY AS before_quantity, after.QUANTITY AS after_quantity
FROM (SELECT DISTINCT id, op, ts_ms, before, after FROM events)
"""

STREAM_CHANGE_RATE_WINDOWS = f"""
WITH {LOG_CTES}
SELECT to_timestamp((floor(ts_ms / 900000) - back) * 900) AS window_start, op, count(*) AS events,
       min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms
FROM (SELECT op, ts_ms, unnest([0, 1, 2, 3]) AS back FROM events)
GROUP BY 1, 2
"""

STREAM_EDIT_SESSIONS = f"""
WITH {LOG_CTES},
paused AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS pause
    FROM (SELECT DISTINCT id, seq, op, ts_ms FROM events))
SELECT id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS events,
       count(*) FILTER (op = 'd') AS deletes
FROM (SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY id ORDER BY ts_ms) AS burst
      FROM paused)
GROUP BY id, burst
"""

STREAM_LANDING_AUDIT = f"""
SELECT partition_no, offset_no, id, op, ts_ms, count(DISTINCT seq) AS landed_copies,
       min(batch_id) AS first_batch
FROM (WITH {TOPIC_EVENT_CTES}, {change_ctes_sql("sent")} FROM events)
LEFT JOIN (WITH {LOG_CTES} FROM events) USING (id, op, ts_ms)
GROUP BY partition_no, offset_no, id, op, ts_ms
"""
