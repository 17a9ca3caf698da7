"""DuckDB SQL equivalents of the results in ``rowtide.plans.replica``."""

from rowtide.plans.common_sql import (
    COLUMNS,
    DUMPED_IMAGE,
    LOG_CTES,
    PAYLOAD,
    ROW,
    TOPIC_EVENT_CTES,
    TYPED_DUMP,
    change_ctes_sql,
    live,
    latest_changes_sql,
)

_SERVING_CASTS = {
    "latitude": "CAST(latitude AS DOUBLE)",
    "longitude": "CAST(longitude AS DOUBLE)",
}
SERVED_COLUMNS = ", ".join(
    f'{_SERVING_CASTS.get(name, name)} AS "{name.upper()}"' for name in PAYLOAD
)

FACT_SALES_VIEW = f"SELECT {SERVED_COLUMNS} FROM replica_rows"

SORTED_REPLICA_EXPORT = (
    "SELECT rank() OVER (ORDER BY id) AS id_rank, * FROM replica_rows"
)

REPLICA_DUPLICATE_CLEANUP = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM replica_rows
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ["last_updated", *PAYLOAD])}) = 1
"""

EXPIRE_DELETE_MARKERS = f"""
WITH {LOG_CTES}
SELECT {ROW}, ts_ms, op = 'd' AS is_marker
FROM {latest_changes_sql()}
WHERE op <> 'd' OR ts_ms >= epoch_ms(TIMESTAMP '2025-03-08')
"""

PREVIEW_SOURCE_AND_REPLICA = f"""
SELECT 'source' AS hop, {TYPED_DUMP} FROM source_now QUALIFY rank() OVER (ORDER BY id) <= 10
UNION ALL
SELECT 'replica', {ROW} FROM replica_rows QUALIFY dense_rank() OVER (ORDER BY id) <= 10
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(source.{name} IS DISTINCT FROM stored.{name}) THEN '{name}' END"
    for name in PAYLOAD
)

RECONCILE_SOURCE_REPLICA = f"""
WITH compared AS (
    SELECT id, count(source.id) > 0 AS in_source, count(stored.id) AS replica_copies,
           concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
    FROM (SELECT {TYPED_DUMP} FROM source_now) source FULL JOIN replica_rows stored USING (id)
    GROUP BY id)
SELECT id,
       CASE WHEN replica_copies = 0 THEN 'missing' WHEN NOT in_source THEN 'extra'
            WHEN replica_copies > 1 THEN 'duplicated' WHEN differing <> '' THEN 'changed'
       END AS status,
       replica_copies,
       CASE WHEN status IN ('duplicated', 'changed') THEN differing END AS changed_columns
FROM compared WHERE status IS NOT NULL
"""

RECONCILE_ID_RANGES = f"""
WITH {LOG_CTES}
SELECT id - (id % 32 + 32) % 32 AS range_start, count(dumped) AS source_rows,
       count(image) AS log_rows, bool_and(dumped IS NOT DISTINCT FROM image) AS in_sync
FROM (SELECT id, {DUMPED_IMAGE} AS dumped FROM source_prior)
FULL JOIN {live("events WHERE ts_ms <= 1741305600000")} USING (id)
GROUP BY 1
"""

REPAIR_REPLICA = f"""
SELECT source.*,
       CASE WHEN status IS NULL
            THEN (SELECT max(last_updated) FROM replica_rows stored WHERE stored.id = source.id)
            ELSE TIMESTAMPTZ '2025-03-15 00:00:00+00' END AS last_updated,
       CASE WHEN status IS NULL THEN 'kept' WHEN status = 'missing' THEN 'inserted'
            ELSE 'replaced' END AS action
FROM (SELECT {TYPED_DUMP} FROM source_now) source LEFT JOIN ({RECONCILE_SOURCE_REPLICA}) USING (id)
"""

REPLICA_ROW_PROVENANCE = f"""
WITH {LOG_CTES},
paired AS (
    SELECT id, last_updated, {{'ts_ms': ts_ms, 'seq': seq, 'op': op}} AS event,
           ts_ms * 1000 <= epoch_us(last_updated) AS is_earlier
    FROM (SELECT DISTINCT id, last_updated FROM replica_rows WHERE last_updated IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT id, seq, op, ts_ms FROM events) USING (id))
SELECT id, last_updated, newest.seq, newest.op, newest.ts_ms, later_events
FROM (SELECT id, last_updated, max(event) FILTER (is_earlier) AS newest,
             count(*) FILTER (NOT is_earlier) AS later_events
      FROM paired GROUP BY id, last_updated)
"""

_ROW_STRUCT = "{" + ", ".join(f"'{name}': {name}" for name in COLUMNS) + "}"
_FINAL_STATE_SELECT = (
    f"SELECT id, ts_ms, CASE WHEN op <> 'd' THEN {_ROW_STRUCT} END AS held"
)

TRACE_REPLICA_DRIFT = f"""
SELECT id,
       CASE WHEN logged.held IS NOT DISTINCT FROM truth THEN 'not_applied'
            WHEN topic.id IS NOT NULL AND topic.held IS NOT DISTINCT FROM truth THEN 'not_landed'
            ELSE 'not_in_feed' END AS cause,
       logged.ts_ms AS log_ts_ms, topic.ts_ms AS topic_ts_ms
FROM ({RECONCILE_SOURCE_REPLICA})
LEFT JOIN (SELECT id, {_ROW_STRUCT} AS truth FROM (SELECT {TYPED_DUMP} FROM source_now)) USING (id)
LEFT JOIN (WITH {LOG_CTES} {_FINAL_STATE_SELECT} FROM {latest_changes_sql()}) logged USING (id)
LEFT JOIN (WITH {TOPIC_EVENT_CTES}, {change_ctes_sql("sent")} {_FINAL_STATE_SELECT}
           FROM {latest_changes_sql(order="ts_ms DESC, partition_no DESC, offset_no DESC")}) topic USING (id)
"""

ERASE_DEPARTED_BUYERS_JOB = """
WITH places (held_in, seq, id, ncode, mobile) AS (
    SELECT 'before', seq, before.ID, before.NCODE_MASKED, before.MOBILE_MASKED
    FROM change_log WHERE before IS NOT NULL
    UNION ALL
    SELECT 'after', seq, after.ID, after.NCODE_MASKED, after.MOBILE_MASKED
    FROM change_log WHERE after IS NOT NULL
    UNION ALL
    SELECT 'replica', NULL, id, ncode_masked, mobile_masked FROM replica_rows),
rewritten AS (
    SELECT *,
           CASE WHEN trim(ncode, ' ') IN (
               SELECT trim(ncode_masked, ' ') FROM source_now UNION SELECT '') THEN ncode END AS n,
           CASE WHEN trim(mobile, ' ') IN (
               SELECT trim(mobile_masked, ' ') FROM source_now UNION SELECT '') THEN mobile END AS m
    FROM places)
SELECT held_in, seq, id, n AS ncode_masked, m AS mobile_masked,
       CAST(n IS DISTINCT FROM ncode AS INT) + CAST(m IS DISTINCT FROM mobile AS INT) AS erased
FROM rewritten
"""
