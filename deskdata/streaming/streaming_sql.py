"""Reference SQL (DuckDB dialect) for the streaming jobs' final results, used to test them.

A stream's final result must equal the same rule applied to all records at
once, whatever the micro-batch boundaries.
"""

from deskdata.plans.dashboards_sql import AGENT_PERFORMANCE_SQL, EXECUTIVE_OVERVIEW_SQL, OPERATIONS_CONTROL_SQL
from deskdata.plans.kpis_sql import CURRENT_TICKETS_CTE
from deskdata.plans.snapshots_sql import SNAPSHOT_TICKET_SHRED_SQL
from deskdata.sql_text import utc_naive

STREAM_VERSION_DEDUP_SQL = utc_naive("SELECT DISTINCT id, updated_at FROM ticket_versions", "updated_at")

STREAM_TICKET_VOLUME_WINDOWS_SQL = """
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, created_at, row_number() OVER (PARTITION BY id ORDER BY run_id, page_no, pos) AS rn
    FROM ticket_versions) x
  WHERE rn = 1
)
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', created_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       count(*) AS tickets
FROM first GROUP BY 1, 2
"""

STREAM_SLA_BREACH_ALERTS_SQL = """
WITH t AS (
  SELECT v.*, lower(trim(v.priority)) AS p,
    coalesce(s.reply_target_minutes, (SELECT reply_target_minutes FROM sla_targets WHERE priority = 'low')) AS rt,
    coalesce(s.resolution_target_minutes, (SELECT resolution_target_minutes FROM sla_targets WHERE priority = 'low')) AS st
  FROM ticket_versions v LEFT JOIN sla_targets s ON s.priority = lower(trim(v.priority))
),
b AS (
  SELECT id, 'reply' AS target, p, metric_set.reply_time_in_minutes.calendar - rt AS over, run_id, page_no, pos
  FROM t WHERE metric_set.reply_time_in_minutes.calendar > rt
  UNION ALL
  SELECT id, 'resolution', p, metric_set.full_resolution_time_in_minutes.calendar - st, run_id, page_no, pos
  FROM t WHERE status IN ('solved', 'closed') AND metric_set.full_resolution_time_in_minutes.calendar > st
),
first AS (
  SELECT *, row_number() OVER (PARTITION BY id, target ORDER BY run_id, page_no, pos) AS rn FROM b
)
SELECT id AS ticket_id, target, p AS priority, CAST(over AS BIGINT) AS minutes_over, run_id
FROM first WHERE rn = 1
"""

STREAM_BACKLOG_BY_GROUP_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT group_id, count(*) AS open_tickets FROM cur
WHERE status IN ('new', 'open', 'pending', 'hold') GROUP BY group_id
"""

CONTINUOUS_REFRESH_STREAM_SQL = utc_naive(
    f"""
WITH {CURRENT_TICKETS_CTE}
SELECT id, updated_at, status, run_id, page_no, pos FROM cur
""",
    "updated_at",
)

INCREMENTAL_FILE_INGEST_SQL = f"""
WITH shred AS ({SNAPSHOT_TICKET_SHRED_SQL})
SELECT file_path, pos, id, updated_at FROM shred
"""

#: Rows and tickets of the three dashboard datasets over all records.
DASHBOARD_REFRESH_SQL = f"""
SELECT 'executive_overview' AS dataset, count(*) AS rows, coalesce(sum(created), 0)::BIGINT AS tickets FROM ({EXECUTIVE_OVERVIEW_SQL})
UNION ALL SELECT 'operations_control', count(*), coalesce(sum(tickets), 0)::BIGINT FROM ({OPERATIONS_CONTROL_SQL})
UNION ALL SELECT 'agent_performance', count(*), coalesce(sum(handled), 0)::BIGINT FROM ({AGENT_PERFORMANCE_SQL})
"""
