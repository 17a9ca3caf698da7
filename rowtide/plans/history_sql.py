"""DuckDB reference queries for ``rowtide.plans.history``."""

from rowtide.plans.common_sql import (
    COLUMNS,
    LOG_CTES,
    PAYLOAD,
    ROW,
    live,
    total,
    typed_row_sql,
    latest_changes_sql,
)

STATE_AS_OF_CHANGE_TIME = f"""
WITH {LOG_CTES}
SELECT {ROW}, 'state as of 2 hours ago' AS description
FROM {live("changes WHERE ts_ms < 1741600800000")}
ORDER BY id
"""

BATCH_CHANGE_SETS = f"""
WITH {LOG_CTES}
SELECT batch_id, {ROW}, op, ts_ms, seq, count(*) OVER (PARTITION BY batch_id, id) AS events
FROM (SELECT DISTINCT * FROM changes)
QUALIFY row_number() OVER (PARTITION BY batch_id, id ORDER BY ts_ms DESC, seq DESC) = 1
"""

REPLICA_AT_COMMIT = f"""
WITH {LOG_CTES}
SELECT {ROW}, state.batch_id AS written_batch, commit_hash
FROM {live("changes WHERE batch_id <= 72")} state JOIN commit_log ON commit_log.batch_id = 72
"""

REPLICA_AT_TIMESTAMP = f"""
WITH {LOG_CTES},
served AS (
    SELECT max(batch_id) FROM commit_log WHERE committed_at <= TIMESTAMPTZ '2025-03-06 14:50:00+00')
SELECT {ROW}, (FROM served) AS version FROM {live("changes WHERE batch_id <= (FROM served)")}
"""

REPLICA_BEFORE_LAST_MERGE = f"""
WITH {LOG_CTES}
SELECT {ROW} FROM {live("changes WHERE batch_id <= 240")}
"""

TWO_CLOCK_DIFFERENCE = f"""
WITH {LOG_CTES},
version AS (
    SELECT max(batch_id) FROM commit_log WHERE committed_at <= TIMESTAMPTZ '2025-03-05 13:55:00+00')
SELECT id,
       CASE WHEN actual.op <> 'd' AND coalesce(served.op, 'd') = 'd' THEN 'not_yet_visible'
            WHEN served.op <> 'd' AND coalesce(actual.op, 'd') = 'd' THEN 'only_served'
            WHEN actual.op <> 'd' AND actual.ts_ms <> served.ts_ms THEN 'other_version'
       END AS status,
       actual.ts_ms AS true_ts_ms, served.ts_ms AS served_ts_ms
FROM {latest_changes_sql("changes WHERE ts_ms < epoch_ms(TIMESTAMP '2025-03-05 13:55:00')")} actual
FULL JOIN {latest_changes_sql("changes WHERE batch_id <= (FROM version)")} served USING (id)
WHERE status IS NOT NULL
"""

COMMIT_SIZE_TIMELINE = f"""
WITH {LOG_CTES},
versions AS (
    SELECT commit_log.batch_id, op, quantity
    FROM commit_log JOIN changes ON changes.batch_id <= commit_log.batch_id
    QUALIFY row_number() OVER (PARTITION BY commit_log.batch_id, id
                               ORDER BY ts_ms DESC, seq DESC) = 1)
SELECT batch_id, committed_at, count(op) AS live_rows, {total("quantity")} AS total_quantity,
       count(op) - lag(count(op), 1, 0) OVER (ORDER BY batch_id) AS row_change
FROM commit_log LEFT JOIN (FROM versions WHERE op <> 'd') USING (batch_id)
GROUP BY batch_id, committed_at
"""

_ROW_STRUCT = "{" + ", ".join(f"'{name}': {name}" for name in COLUMNS) + "}"

NET_CHANGES_BETWEEN_COMMITS = f"""
WITH {LOG_CTES}
SELECT CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END
           AS change_type,
       unnest(coalesce(later, earlier)), earlier.quantity AS old_quantity
FROM (SELECT id, {_ROW_STRUCT} AS earlier FROM {live("changes WHERE batch_id <= 96")})
FULL JOIN (SELECT id, {_ROW_STRUCT} AS later FROM {live("changes WHERE batch_id <= 240")}) USING (id)
WHERE earlier IS DISTINCT FROM later
"""

ROLLBACK_TO_COMMIT = f"""
WITH {LOG_CTES},
wanted AS (SELECT id, image FROM {live("events WHERE batch_id <= 243")}),
present AS (SELECT id, image FROM {live("events")})
SELECT {typed_row_sql("image.{}".format)}, op, (SELECT max(ts_ms) + 1 FROM changes) AS ts_ms
FROM (SELECT *, CASE WHEN id IN (SELECT id FROM present) THEN 'u' ELSE 'c' END AS op
      FROM (FROM wanted EXCEPT FROM present)
      UNION ALL
      SELECT *, 'd' FROM present WHERE id NOT IN (SELECT id FROM wanted))
"""

ROW_VERSION_HISTORY = f"""
WITH {LOG_CTES}
SELECT {ROW}, ts_ms AS valid_from_ms,
       lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS valid_to_ms,
       valid_to_ms IS NULL AS is_current
FROM (FROM changes QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY seq DESC) = 1)
QUALIFY op <> 'd'
"""

COLUMN_CHANGE_AUDIT = """
WITH updates AS (
    SELECT min(seq) AS seq, ts_ms, before, after FROM change_log
    WHERE op = 'u' AND before IS NOT NULL AND ts_ms IS NOT NULL AND after.ID IS NOT NULL
    GROUP BY ts_ms, before, after)
""" + " UNION ALL ".join(
    f"""
    SELECT seq, '{name}' AS column_name, after.ID AS id, ts_ms,
           CAST(before.{name} AS VARCHAR) AS old_value, CAST(after.{name} AS VARCHAR) AS new_value
    FROM updates WHERE before.{name} IS DISTINCT FROM after.{name}"""
    for name in PAYLOAD
)

DELETED_ROWS_RECOVERY = f"""
WITH {LOG_CTES}
SELECT {ROW}, ts_ms AS deleted_ms,
       (SELECT min(ts_ms) FROM changes WHERE changes.id = newest.id AND op <> 'd') AS first_seen_ms
FROM {latest_changes_sql()} newest
WHERE op = 'd'
"""

KEY_CHANGE_LINEAGE = f"""
WITH RECURSIVE {LOG_CTES},
links AS (
    SELECT gone.id AS a, come.id AS b
    FROM events gone JOIN events come ON gone.ts_ms = come.ts_ms AND gone.id <> come.id
     AND {" AND ".join(f"gone.image.{n} IS NOT DISTINCT FROM come.image.{n}" for n in PAYLOAD)}
    WHERE gone.op = 'd' AND come.op = 'c'),
edges AS MATERIALIZED (FROM links UNION SELECT b, a FROM links),
reach (id, relative) AS (
    SELECT a, a FROM edges UNION SELECT id, b FROM reach JOIN edges ON relative = a)
SELECT id, min(relative) AS family_id, count(*) AS family_size,
       max(relative) FILTER (relative IN (SELECT id FROM {live()})) AS current_id
FROM reach
GROUP BY id
"""
