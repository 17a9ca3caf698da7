"""DuckDB reference queries for ``rowtide.plans.changelog``."""

from rowtide.plans.common_sql import LOG_CTES, ROW, WIDE_INTEGERS, typed_row_sql

FLATTEN_CHANGES = f"WITH {LOG_CTES} SELECT {ROW}, op, ts_ms, seq, batch_id FROM changes"

FLATTEN_WITH_BEFORE_FALLBACK = f"""
SELECT {typed_row_sql("coalesce(after.{0}, before.{0})".format)}, op, ts_ms, seq
FROM change_log
WHERE op IS NOT NULL AND coalesce(after.ID, before.ID) IS NOT NULL
"""

_OVERFLOWS = " OR ".join(
    f"image.{name} NOT BETWEEN {-(2**63)} AND {2**63 - 1}" for name in WIDE_INTEGERS
)

QUARANTINE_INVALID_EVENTS = f"""
WITH checked AS (
    SELECT *, CASE WHEN op IS NULL THEN 'null_op'
                   WHEN op NOT IN ('c', 'u', 'd', 'r') THEN 'unknown_op'
                   WHEN image IS NULL THEN 'no_image'
                   WHEN image.ID IS NULL THEN 'null_key'
                   WHEN ts_ms IS NULL THEN 'null_time'
                   WHEN {_OVERFLOWS} THEN 'overflow' END AS reason
    FROM (SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image FROM change_log))
SELECT seq, batch_id, image.ID AS id, op, ts_ms, reason, reason <> 'overflow' AS dropped,
       count(*) AS copies
FROM checked WHERE reason IS NOT NULL
GROUP BY ALL
"""

BATCH_ROW_COUNTS = f"""
WITH {LOG_CTES},
batches AS (SELECT batch_id FROM change_log UNION SELECT batch_id FROM commit_log)
SELECT batch_id,
       (SELECT count(*) FROM change_log WHERE change_log.batch_id = batches.batch_id)
           AS landed_rows,
       count(op) AS valid_rows,
       count(*) FILTER (op = 'c') AS inserts, count(*) FILTER (op = 'u') AS updates,
       count(*) FILTER (op = 'd') AS deletes, count(*) FILTER (op = 'r') AS snapshot_reads,
       count(DISTINCT id) AS changed_ids, coalesce(max(ts_ms), 0) AS max_ts_ms,
       count(op) = 0 AS skipped, batch_id IN (SELECT batch_id FROM commit_log) AS committed
FROM batches LEFT JOIN events USING (batch_id)
GROUP BY batch_id
"""

COMPACT_CHANGE_LOG = f"""
WITH {LOG_CTES},
once AS (SELECT DISTINCT seq, batch_id, id, op, ts_ms, image.QUANTITY AS quantity FROM events)
SELECT *, 0 AS folded FROM once WHERE ts_ms >= 1741600800000
UNION ALL
SELECT *, count(*) OVER (PARTITION BY id) - 1 FROM once WHERE ts_ms < 1741600800000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, seq DESC) = 1
"""

LOG_PARTITION_BY_HOUR = """
SELECT CAST(floor(ts_ms / 3600000) AS BIGINT) * 3600000 AS hour_start_ms, count(*) AS landed_rows,
       count(DISTINCT batch_id) AS batches, min(seq) AS min_seq, max(seq) AS max_seq
FROM change_log
GROUP BY ALL
"""
