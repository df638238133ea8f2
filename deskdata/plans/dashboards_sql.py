"""Reference SQL (DuckDB dialect) for the dashboard datasets, used to test them."""

from deskdata.plans.kpis_sql import CURRENT_TICKETS_CTE, SLA_OUTCOMES_CTE, STORED_USERS_CTE

_AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"

EXECUTIVE_OVERVIEW_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {SLA_OUTCOMES_CTE},
months AS (
  SELECT CAST(g AS DATE) AS month_start, least(g + INTERVAL 1 MONTH, {_AS_OF}) AS month_end
  FROM (SELECT min(created_at) AS f FROM base) s,
       generate_series(date_trunc('month', s.f), date_trunc('month', {_AS_OF}), INTERVAL 1 MONTH) t(g)
)
SELECT m.month_start,
  (SELECT count(*) FROM base b WHERE CAST(date_trunc('month', b.created_at) AS DATE) = m.month_start) AS created,
  (SELECT count(*) FROM base b WHERE CAST(date_trunc('month', b.resolved_at) AS DATE) = m.month_start) AS resolved,
  (SELECT CASE WHEN count_if(reply_outcome IN ('met', 'breached')) > 0
               THEN count_if(reply_outcome = 'met') / count_if(reply_outcome IN ('met', 'breached')) END
   FROM outcomes o WHERE CAST(date_trunc('month', o.created_at) AS DATE) = m.month_start) AS reply_rate,
  (SELECT CASE WHEN count_if(resolution_outcome IN ('met', 'breached')) > 0
               THEN count_if(resolution_outcome = 'met') / count_if(resolution_outcome IN ('met', 'breached')) END
   FROM outcomes o WHERE CAST(date_trunc('month', o.created_at) AS DATE) = m.month_start) AS resolution_rate,
  (SELECT count(*) FROM base b
   WHERE b.created_at < m.month_end AND (b.resolved_at IS NULL OR b.resolved_at >= m.month_end)) AS open_at_end
FROM months m
"""

OPERATIONS_CONTROL_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {SLA_OUTCOMES_CTE},
aged AS (SELECT *, floor(age_us / 86400000000.0) AS age FROM outcomes)
SELECT channel, count(*) AS tickets, count(*) / (SELECT count(*) FROM base) AS share,
  avg(reply_minutes) AS mean_reply_minutes,
  avg(CASE WHEN is_resolved THEN full_res END) AS mean_resolution_minutes,
  count(*) FILTER (WHERE reply_outcome = 'breached') + count(*) FILTER (WHERE resolution_outcome = 'breached') AS breaches,
  count(*) FILTER (WHERE NOT is_resolved AND age < 1) AS open_0_1,
  count(*) FILTER (WHERE NOT is_resolved AND age >= 1 AND age < 3) AS open_1_3,
  count(*) FILTER (WHERE NOT is_resolved AND age >= 3 AND age < 7) AS open_3_7,
  count(*) FILTER (WHERE NOT is_resolved AND age >= 7 AND age < 30) AS open_7_30,
  count(*) FILTER (WHERE NOT is_resolved AND age >= 30) AS open_30_plus
FROM aged GROUP BY channel
"""

AGENT_PERFORMANCE_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {STORED_USERS_CTE},
a AS (
  SELECT assignee_id, count(*) AS handled, count(*) FILTER (WHERE is_resolved) AS resolved,
         avg(reply_minutes) AS mean_reply_minutes,
         count(*) FILTER (WHERE reopens IS NOT NULL AND (is_resolved OR reopens > 0)) AS ever_resolved,
         count(*) FILTER (WHERE reopens > 0) AS reopened
  FROM base WHERE assignee_id IS NOT NULL GROUP BY assignee_id
),
weekly AS (
  SELECT assignee_id, CAST(date_trunc('week', resolved_at) AS DATE) AS w
  FROM base WHERE assignee_id IS NOT NULL AND resolved_at IS NOT NULL
),
this_week AS (
  SELECT a.assignee_id,
    (SELECT count(*) FROM weekly x WHERE x.assignee_id = a.assignee_id
       AND x.w = CAST(date_trunc('week', {_AS_OF}) AS DATE)) AS week_resolved,
    (SELECT count(*) FROM weekly x WHERE x.assignee_id = a.assignee_id
       AND x.w BETWEEN CAST(date_trunc('week', {_AS_OF}) AS DATE) - 21
                   AND CAST(date_trunc('week', {_AS_OF}) AS DATE)) AS last4,
    (SELECT min(w) FROM weekly x WHERE x.assignee_id = a.assignee_id) AS first_week
  FROM a
)
SELECT a.assignee_id, u.name, a.handled, a.resolved, a.mean_reply_minutes,
  CASE WHEN a.ever_resolved > 0 THEN a.reopened / a.ever_resolved END AS reopen_rate,
  CASE WHEN t.first_week IS NOT NULL AND t.first_week <= CAST(date_trunc('week', {_AS_OF}) AS DATE)
       THEN t.week_resolved ELSE 0 END AS week_resolved,
  CASE WHEN t.first_week IS NOT NULL AND t.first_week <= CAST(date_trunc('week', {_AS_OF}) AS DATE)
       THEN t.last4 / (least(4, (CAST(date_trunc('week', {_AS_OF}) AS DATE) - t.first_week) / 7 + 1)) END AS trailing_mean
FROM a LEFT JOIN stored_users u ON u.id = a.assignee_id LEFT JOIN this_week t ON t.assignee_id = a.assignee_id
"""
