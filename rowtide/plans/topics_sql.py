"""DuckDB SQL equivalents of the results in ``rowtide.plans.topics``."""

from rowtide.plans.common_sql import COLUMNS, RECORDS_CTE, TOPIC_EVENT_CTES, spread
from rowtide.sales import SALES_TOPIC

SCAN_TOPIC_ENVELOPES = f"""
WITH {RECORDS_CTE}
SELECT topic, partition_no, offset_no, appended_at, octet_length(record_value) AS value_bytes,
       CASE WHEN record_value IS NULL THEN 'tombstone' WHEN body IS NULL THEN 'corrupt'
            ELSE 'ok' END AS status,
       try(CAST(decode(record_key) ->> 'ID' AS BIGINT)) AS key_id,
       body ->> 'op' AS op, CAST(body ->> 'ts_ms' AS BIGINT) AS ts_ms,
       CAST(body ->> '$.before.ID' AS BIGINT) AS before_id,
       CAST(body ->> '$.after.ID' AS BIGINT) AS after_id,
       CAST(body ->> '$.after.QUANTITY' AS DECIMAL(19, 0)) AS after_quantity
FROM records
"""

LAND_TOPIC_JOB = f"""
WITH {TOPIC_EVENT_CTES}
SELECT topic, partition_no, offset_no, op, ts_ms, {spread("before", "after")} FROM sent
"""

COMPACT_TOPIC = """
SELECT topic, partition_no, offset_no, appended_at, decode(record_key) AS key_text,
       octet_length(record_value) AS value_bytes, count(*) OVER same_key - 1 AS superseded
FROM (SELECT DISTINCT * FROM topic_records WHERE record_key IS NOT NULL)
WINDOW same_key AS (PARTITION BY topic, partition_no, record_key)
QUALIFY offset_no = max(offset_no) OVER same_key AND record_value IS NOT NULL
"""

TOPIC_SCHEMA_DRIFT = f"""
WITH {RECORDS_CTE},
images AS (
    SELECT appended_at, body -> 'after' AS image FROM records
    WHERE topic = '{SALES_TOPIC}' AND json_type(body, 'after') = 'OBJECT')
SELECT field_name, field_name IN {tuple(name.upper() for name in COLUMNS)} AS declared,
       count(*) AS present,
       count(*) FILTER (json_type(image, field_name) = 'NULL') AS null_values,
       (SELECT count(*) FROM images) - count(*) AS absent,
       min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM (SELECT *, unnest(json_keys(image)) AS field_name FROM images)
GROUP BY field_name
"""

TOPIC_PARTITION_BALANCE = """
SELECT topic, partition_no, count(*) AS records, count(*) - count(record_value) AS tombstones,
       count(DISTINCT record_key) AS distinct_keys, max(of_key) AS top_key_records,
       count(DISTINCT record_key) FILTER (of_key < of_key_anywhere) AS shared_keys
FROM (SELECT *, count(record_key) OVER (PARTITION BY topic, record_key, partition_no) AS of_key,
             count(record_key) OVER (PARTITION BY topic, record_key) AS of_key_anywhere
      FROM (SELECT DISTINCT * FROM topic_records))
GROUP BY topic, partition_no
"""

CONSUMER_GROUP_LAG = """
WITH positions AS (
    SELECT consumer_group, topic, partition_no, arg_max(next_offset, commit_no) AS current_offset,
           count(*) FILTER (next_offset < previous) AS rewinds
    FROM (SELECT *, lag(next_offset) OVER (PARTITION BY consumer_group, topic, partition_no
                                           ORDER BY commit_no) AS previous
          FROM offset_commits)
    GROUP BY ALL)
SELECT consumer_group, topic, partition_no, current_offset, max(offset_no) + 1 AS end_offset,
       CASE WHEN end_offset < current_offset THEN 0 ELSE end_offset - current_offset END
           AS lag_records,
       min(appended_at) FILTER (offset_no >= current_offset) AS oldest_unread_at, rewinds
FROM positions LEFT JOIN topic_records USING (topic, partition_no)
GROUP BY consumer_group, topic, partition_no, current_offset, rewinds
"""
