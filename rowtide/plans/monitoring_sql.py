"""DuckDB SQL equivalents of the exact results in ``rowtide.plans.monitoring``."""

from rowtide.plans.common_sql import LOG_CTES, latest_changes_sql

REPLICATION_LAG = """
WITH captured AS (
    SELECT DISTINCT seq, row_key, ts_ms, lower(table_name) AS name,
           (SELECT coalesce(max(last_ts), 0) FROM cdc_watermark
            WHERE cdc_watermark.table_name = lower(captured_changes.table_name)) AS last_ts
    FROM captured_changes WHERE schema_name = 'C##DBZUSER')
SELECT name AS table_name, last_ts, count(*) FILTER (ts_ms > last_ts) AS pending_events,
       count(DISTINCT row_key) FILTER (ts_ms > last_ts) AS pending_keys,
       min(ts_ms) FILTER (ts_ms > last_ts) AS oldest_pending_ms,
       greatest(max(ts_ms) - last_ts, 0) AS behind_ms
FROM captured
GROUP BY name, last_ts
"""

LATE_EVENT_REPORT = f"""
WITH {LOG_CTES}
SELECT *, max(ts_ms) OVER earlier AS high_water_ms, high_water_ms - ts_ms AS late_by_ms,
       max(ts_ms) OVER (PARTITION BY id ORDER BY seq) > ts_ms AS superseded
FROM (SELECT DISTINCT seq, batch_id, id, op, ts_ms FROM events)
WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY ts_ms < high_water_ms
"""

BOOKMARK_MISSED_EVENTS = f"""
WITH {LOG_CTES},
batches AS (SELECT batch_id, max(ts_ms) AS newest FROM events GROUP BY batch_id),
taken AS (
    SELECT id, ts_ms FROM events
    WHERE ts_ms > (SELECT greatest(max(newest), 0) FROM batches
                   WHERE batches.batch_id < events.batch_id))
SELECT id, op, ts_ms, batch_id,
       (SELECT max(ts_ms) FROM taken WHERE taken.id = newest.id) AS taken_ts_ms
FROM {latest_changes_sql("events")} newest ANTI JOIN taken USING (id, ts_ms)
"""

LOOKBACK_COVERAGE = f"""
WITH {LOG_CTES},
batches AS (SELECT batch_id, max(ts_ms) AS newest FROM events GROUP BY batch_id),
tried AS (
    SELECT *, ts_ms + CAST(lookback_hours AS BIGINT) * 3600000 > bookmark AS taken,
           max(ts_ms) OVER (PARTITION BY id) AS newest_ms
    FROM (SELECT id, ts_ms, unnest([0, 1, 3, 6, 12, 24, 72, 168]) AS lookback_hours,
                 (SELECT greatest(max(newest), 0) FROM batches
                  WHERE batches.batch_id < events.batch_id) AS bookmark
          FROM events))
SELECT lookback_hours, count(*) FILTER (NOT taken) AS skipped_rows,
       count(DISTINCT id) - count(DISTINCT id) FILTER (taken AND ts_ms = newest_ms) AS stale_ids
FROM tried
GROUP BY lookback_hours
"""

DUPLICATE_DELIVERY_REPORT = f"""
WITH {LOG_CTES}
SELECT min(seq) AS first_seq, id, op, ts_ms, count(*) AS copies, count(DISTINCT seq) AS sends,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM events
GROUP BY id, op, ts_ms, before, after
HAVING count(*) > 1
"""

IMAGE_CHAIN_BREAKS = f"""
WITH {LOG_CTES},
linked AS (
    SELECT *, lag(seq) OVER of_row AS previous_seq, lag(after) OVER of_row AS left_behind,
           lag(op, 1, 'd') OVER of_row <> 'd' AS present
    FROM (SELECT min(seq) AS seq, id, op, ts_ms, before, after FROM events GROUP BY ALL)
    WINDOW of_row AS (PARTITION BY id ORDER BY ts_ms, seq))
SELECT seq, id, op, ts_ms,
       CASE WHEN op IN ('u', 'd') AND NOT present THEN 'no_row'
            WHEN op = 'c' AND present THEN 'already_present'
            WHEN op IN ('u', 'd') AND before IS NOT NULL AND before IS DISTINCT FROM left_behind
                THEN 'before_differs' END AS problem,
       previous_seq
FROM linked WHERE problem IS NOT NULL
"""

CHANGE_VOLUME_ANOMALIES = f"""
WITH {LOG_CTES},
edits AS (
    SELECT id, CAST(floor(ts_ms / 3600000) AS BIGINT) AS hour_no FROM events
    WHERE op IN ('u', 'd')),
counted AS (
    SELECT hour_no, count(DISTINCT id) AS changed_ids, (hour_no % 24 + 24) % 24 AS of_day
    FROM (SELECT unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no FROM edits)
    LEFT JOIN edits USING (hour_no)
    GROUP BY hour_no)
SELECT to_timestamp(hour_no * 3600) AS hour_start, changed_ids, usual,
       median(abs(changed_ids - usual)) OVER (PARTITION BY of_day) AS spread,
       (changed_ids - usual) / greatest(spread, 1) AS score, abs(score) > 6 AS unusual
FROM (SELECT *, median(changed_ids) OVER (PARTITION BY of_day) AS usual FROM counted)
"""
