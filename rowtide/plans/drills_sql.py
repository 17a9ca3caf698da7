"""DuckDB reference queries for ``rowtide.plans.drills``, equivalent to failure-free runs."""

from rowtide.plans.batch_sql import batch_runs_sql
from rowtide.plans.common_sql import LOG_CTES, ROW, live
from rowtide.plans.history_sql import COMMIT_SIZE_TIMELINE
from rowtide.plans.replica_sql import SERVED_COLUMNS

BATCH_SYNC_CRASH_RETRY = f"""
WITH {batch_runs_sql(144, None)}
SELECT {ROW}, ts_ms FROM {live("applied_2")}
"""

STREAM_RESTART_RESUME = f"""
WITH {LOG_CTES}
SELECT {ROW}, CASE WHEN batch_id <= 144 THEN 1 ELSE 2 END AS written_in_run FROM {live()}
"""

REPUBLISH_VIEW_JOB = f"""
WITH {LOG_CTES}
SELECT {SERVED_COLUMNS}
FROM {live("changes WHERE batch_id <= (SELECT max(batch_id) FROM commit_log)")}
"""

CONCURRENT_READ_CONSISTENCY = f"""
SELECT batch_id, commit_hash, live_rows AS lines, total_quantity, live_rows AS expected_lines,
       total_quantity AS expected_quantity,
       CASE WHEN batch_id = max(batch_id) OVER (PARTITION BY step) THEN CAST(0 AS BIGINT) END
           AS torn_reads,
       true AS consistent
FROM (SELECT *, ntile(6) OVER (ORDER BY batch_id) AS step FROM commit_log)
JOIN ({COMMIT_SIZE_TIMELINE}) USING (batch_id)
"""
