"""Reference SQL (DuckDB dialect) for the star model and related checks, used to test them."""

from deskdata.plans.kpis_sql import CURRENT_TICKETS_CTE, STORED_USERS_CTE
from deskdata.sql_text import utc_naive

_AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

FACT_TICKET_SQL = utc_naive(
    f"""
WITH {CURRENT_TICKETS_CTE}
SELECT c.id AS ticket_id, c.created_at, CAST(c.created_at AT TIME ZONE 'UTC' AS DATE) AS created_date, c.status,
  c.status IN ('solved', 'closed') AS is_resolved,
  CASE WHEN c.status IN ('solved', 'closed') THEN coalesce(c.metric_set.solved_at, c.updated_at) END AS resolved_at,
  lower(trim(c.priority)) AS priority, c.type, c.via.channel AS channel, c.requester_id, c.assignee_id,
  c.group_id, c.organization_id, c.brand_id, c.metric_set IS NOT NULL AS has_metrics,
  c.metric_set.reply_time_in_minutes.calendar AS reply_minutes,
  c.metric_set.full_resolution_time_in_minutes.calendar AS full_resolution_minutes,
  c.metric_set.reply_time_in_minutes.business AS reply_minutes_business,
  c.metric_set.reopens AS reopens, c.metric_set.replies AS replies,
  CAST(coalesce(len(list_distinct(c.tags)), 0) AS INTEGER) AS tag_count
FROM cur c
""",
    "created_at", "resolved_at",
)

DIM_USER_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {STORED_USERS_CTE},
refs AS (
  SELECT requester_id AS user_id FROM cur UNION SELECT submitter_id FROM cur UNION SELECT assignee_id FROM cur
),
ids AS (SELECT user_id FROM refs WHERE user_id IS NOT NULL UNION SELECT id FROM stored_users)
SELECT ids.user_id, u.name, u.email, u.role, u.active, u.organization_id, u.id IS NOT NULL AS is_known
FROM ids LEFT JOIN stored_users u ON u.id = ids.user_id
"""

DIM_DATE_SQL = f"""
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(isodow(d) AS INTEGER) AS day_of_week, isodow(d) >= 6 AS is_weekend,
  CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(date_trunc('month', d) AS DATE) AS month_start
FROM (SELECT min(created_at AT TIME ZONE 'UTC') AS f FROM ticket_versions) s,
     generate_series(CAST(CAST(s.f AS DATE) AS TIMESTAMP),
                     CAST(CAST({_AS_OF} AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP), INTERVAL 1 DAY) t(d)
"""

DIM_CHANNEL_SQL = utc_naive(
    f"""
WITH {CURRENT_TICKETS_CTE}
SELECT via.channel AS channel, min(created_at) AS first_created_at FROM cur GROUP BY via.channel
""",
    "first_created_at",
)

DIM_GROUP_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
ids AS (SELECT id AS group_id FROM ticket_groups UNION SELECT group_id FROM cur WHERE group_id IS NOT NULL)
SELECT ids.group_id, g.name, g.deleted, g.id IS NOT NULL AS is_known
FROM ids LEFT JOIN ticket_groups g ON g.id = ids.group_id
"""

TAG_BRIDGE_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT DISTINCT id AS ticket_id, tag FROM (SELECT id, unnest(tags) AS tag FROM cur) x WHERE tag IS NOT NULL
"""

BUILD_STAR_MODEL_SQL = f"""
WITH fact AS ({FACT_TICKET_SQL}), du AS ({DIM_USER_SQL}), dd AS ({DIM_DATE_SQL}),
     dc AS ({DIM_CHANNEL_SQL}), dg AS ({DIM_GROUP_SQL}), tb AS ({TAG_BRIDGE_SQL})
SELECT 'fact_ticket' AS table_name, count(*) AS rows FROM fact
UNION ALL SELECT 'dim_user', count(*) FROM du
UNION ALL SELECT 'dim_date', count(*) FROM dd
UNION ALL SELECT 'dim_channel', count(*) FROM dc
UNION ALL SELECT 'dim_group', count(*) FROM dg
UNION ALL SELECT 'tag_bridge', count(*) FROM tb
"""

ATTACH_METRIC_SETS_SQL = utc_naive(
    f"""
WITH {CURRENT_TICKETS_CTE},
m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT metric_set.ticket_id AS mt, metric_set.updated_at AS mu,
           metric_set.reply_time_in_minutes.calendar AS reply_minutes,
           metric_set.full_resolution_time_in_minutes.calendar AS full_resolution_minutes,
           row_number() OVER (PARTITION BY metric_set.ticket_id
                              ORDER BY metric_set.updated_at DESC NULLS LAST, run_id, page_no, pos) AS rn
    FROM ticket_versions WHERE metric_set IS NOT NULL AND metric_set.ticket_id IS NOT NULL) x
  WHERE rn = 1
)
SELECT c.id AS ticket_id, m.mu AS metric_updated_at, m.reply_minutes, m.full_resolution_minutes
FROM cur c LEFT JOIN m ON m.mt = c.id
""",
    "metric_updated_at",
)

REFERENTIAL_ORPHANS_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {STORED_USERS_CTE},
refs AS (
  SELECT 'requester' AS reference, requester_id AS value,
         requester_id IN (SELECT id FROM stored_users) AS hit FROM cur WHERE requester_id IS NOT NULL
  UNION ALL SELECT 'submitter', submitter_id, submitter_id IN (SELECT id FROM stored_users)
    FROM cur WHERE submitter_id IS NOT NULL
  UNION ALL SELECT 'assignee', assignee_id, assignee_id IN (SELECT id FROM stored_users)
    FROM cur WHERE assignee_id IS NOT NULL
  UNION ALL SELECT 'group', group_id, group_id IN (SELECT id FROM ticket_groups)
    FROM cur WHERE group_id IS NOT NULL
  UNION ALL SELECT 'problem', problem_id, problem_id IN (SELECT id FROM cur)
    FROM cur WHERE problem_id IS NOT NULL
  UNION ALL SELECT 'follow_up', via.source."from".ticket_id, via.source."from".ticket_id IN (SELECT id FROM cur)
    FROM cur WHERE via.source."from".ticket_id IS NOT NULL
)
SELECT reference, count(*) AS checked, count(*) FILTER (WHERE NOT hit) AS orphans,
       count(DISTINCT value) FILTER (WHERE NOT hit) AS orphan_ids
FROM refs GROUP BY reference
"""

USER_LOGIN_RECENCY_SQL = f"""
WITH {STORED_USERS_CTE}
SELECT role, count(*) AS users, count(*) FILTER (WHERE active) AS active_users,
  count(*) FILTER (WHERE last_login_at IS NULL) AS never_logged_in,
  count(*) FILTER (WHERE last_login_at >= {_AS_OF} - INTERVAL 30 DAY AND last_login_at <= {_AS_OF}) AS recent_30d
FROM stored_users GROUP BY role
"""
