"""Reference SQL (DuckDB dialect) for the ticket KPIs, used to test the Spark jobs.

Each constant states a measure as plainly as SQL allows, often by brute
force (range joins, correlated counts), over the landed tables registered as
views under their own names, with default parameters (``as_of`` 2025-01-01
00:00 UTC, day grain, calendar clock). Times are compared as UTC.
"""

CURRENT_TICKETS_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY updated_at DESC, run_id, page_no, pos) AS rn
    FROM ticket_versions) x
  WHERE rn = 1
),
state AS (
  SELECT id AS ticket_id,
         created_at AT TIME ZONE 'UTC' AS created_at,
         updated_at AT TIME ZONE 'UTC' AS updated_at,
         status,
         status IN ('solved', 'closed') AS is_resolved,
         CASE WHEN status IN ('solved', 'closed')
              THEN coalesce(metric_set.solved_at, updated_at) AT TIME ZONE 'UTC' END AS resolved_at,
         lower(trim(priority)) AS priority,
         via.channel AS channel,
         requester_id, assignee_id, group_id, organization_id,
         metric_set IS NOT NULL AS has_metrics,
         metric_set.reply_time_in_minutes.calendar AS reply_minutes,
         metric_set.reply_time_in_minutes.business AS reply_minutes_business,
         metric_set.first_resolution_time_in_minutes.calendar AS first_res,
         metric_set.full_resolution_time_in_minutes.calendar AS full_res,
         metric_set.reopens AS reopens,
         metric_set.replies AS replies,
         metric_set.group_stations AS group_stations,
         tags
  FROM cur
),
base AS (SELECT * FROM state WHERE status <> 'deleted')
"""

_AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"

TICKET_VOLUME_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
periods AS (
  SELECT CAST(date_trunc('day', created_at) AS DATE) AS p FROM base
  UNION SELECT CAST(date_trunc('day', resolved_at) AS DATE) FROM base WHERE resolved_at IS NOT NULL
)
SELECT p AS period_start,
  (SELECT count(*) FROM base WHERE CAST(date_trunc('day', created_at) AS DATE) = p) AS created,
  (SELECT count(*) FROM base WHERE CAST(date_trunc('day', resolved_at) AS DATE) = p) AS resolved,
  (SELECT count(*) FROM base WHERE CAST(date_trunc('day', created_at) AS DATE) = p AND NOT is_resolved) AS created_open
FROM periods
"""

DEMAND_HEATMAP_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT CAST(d.dow AS INTEGER) AS day_of_week, CAST(h.hr AS INTEGER) AS hour, count(b.ticket_id) AS tickets
FROM range(1, 8) d(dow) CROSS JOIN range(0, 24) h(hr)
LEFT JOIN base b ON isodow(b.created_at) = d.dow AND hour(b.created_at) = h.hr
GROUP BY 1, 2
"""

BACKLOG_TREND_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
spine AS (
  SELECT CAST(g AS DATE) AS period_start,
         least(g + INTERVAL 1 DAY, {_AS_OF}) AS period_end
  FROM (SELECT min(created_at) AS m FROM base) s,
       generate_series(date_trunc('day', s.m), date_trunc('day', {_AS_OF}), INTERVAL 1 DAY) t(g)
)
SELECT period_start, count(b.ticket_id) AS open_at_end
FROM spine LEFT JOIN base b
  ON b.created_at < spine.period_end AND (b.resolved_at IS NULL OR b.resolved_at >= spine.period_end)
GROUP BY period_start
"""

BACKLOG_AGING_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
open_age AS (
  SELECT floor((epoch_us({_AS_OF}) - epoch_us(created_at)) / 86400000000.0) AS age
  FROM base WHERE NOT is_resolved
),
buckets(bucket, lower_days, upper_days) AS (
  VALUES ('0-1', 0, 1), ('1-3', 1, 3), ('3-7', 3, 7), ('7-30', 7, 30), ('30+', 30, NULL)
)
SELECT bucket, CAST(lower_days AS INTEGER) AS lower_days, count(o.age) AS tickets
FROM buckets LEFT JOIN open_age o
  ON (lower_days = 0 OR o.age >= lower_days) AND (upper_days IS NULL OR o.age < upper_days)
GROUP BY bucket, lower_days
"""

SLA_OUTCOMES_CTE = f"""
targeted AS (
  SELECT b.*,
    coalesce(s.reply_target_minutes,
             (SELECT reply_target_minutes FROM sla_targets WHERE priority = 'low')) AS rt,
    coalesce(s.resolution_target_minutes,
             (SELECT resolution_target_minutes FROM sla_targets WHERE priority = 'low')) AS st,
    epoch_us({_AS_OF}) - epoch_us(b.created_at) AS age_us
  FROM base b LEFT JOIN sla_targets s ON s.priority = b.priority
),
outcomes AS (
  SELECT *,
    CASE WHEN NOT has_metrics THEN 'unmeasured'
         WHEN reply_minutes IS NOT NULL THEN CASE WHEN reply_minutes <= rt THEN 'met' ELSE 'breached' END
         WHEN is_resolved THEN 'unmeasured'
         WHEN age_us > CAST(rt AS BIGINT) * 60000000 THEN 'breached'
         ELSE 'pending' END AS reply_outcome,
    CASE WHEN NOT has_metrics THEN 'unmeasured'
         WHEN is_resolved AND full_res IS NOT NULL THEN CASE WHEN full_res <= st THEN 'met' ELSE 'breached' END
         WHEN is_resolved THEN 'unmeasured'
         WHEN age_us > CAST(st AS BIGINT) * 60000000 THEN 'breached'
         ELSE 'pending' END AS resolution_outcome,
    CASE WHEN has_metrics AND reply_minutes IS NOT NULL THEN CAST(reply_minutes AS BIGINT)
         ELSE CAST(floor(age_us / 60000000.0) AS BIGINT) END AS reply_actual,
    CASE WHEN has_metrics AND is_resolved AND full_res IS NOT NULL THEN CAST(full_res AS BIGINT)
         ELSE CAST(floor(age_us / 60000000.0) AS BIGINT) END AS resolution_actual
  FROM targeted
)
"""

SLA_COMPLIANCE_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {SLA_OUTCOMES_CTE},
counts AS (
  SELECT priority, count(*) AS tickets,
    count_if(reply_outcome = 'met') AS reply_met,
    count_if(reply_outcome = 'breached') AS reply_breached,
    count_if(reply_outcome = 'pending') AS reply_pending,
    count_if(reply_outcome = 'unmeasured') AS reply_unmeasured,
    count_if(resolution_outcome = 'met') AS resolution_met,
    count_if(resolution_outcome = 'breached') AS resolution_breached,
    count_if(resolution_outcome = 'pending') AS resolution_pending,
    count_if(resolution_outcome = 'unmeasured') AS resolution_unmeasured
  FROM outcomes GROUP BY priority
)
SELECT priority, tickets, reply_met, reply_breached, reply_pending, reply_unmeasured,
  CASE WHEN reply_met + reply_breached > 0 THEN reply_met / (reply_met + reply_breached) END AS reply_rate,
  resolution_met, resolution_breached, resolution_pending, resolution_unmeasured,
  CASE WHEN resolution_met + resolution_breached > 0
       THEN resolution_met / (resolution_met + resolution_breached) END AS resolution_rate
FROM counts
"""

SLA_BREACHES_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {SLA_OUTCOMES_CTE}
SELECT ticket_id, 'reply' AS target, priority, rt AS target_minutes, reply_actual AS actual_minutes,
       reply_actual - rt AS minutes_over
FROM outcomes WHERE reply_outcome = 'breached'
UNION ALL
SELECT ticket_id, 'resolution', priority, st, resolution_actual, resolution_actual - st
FROM outcomes WHERE resolution_outcome = 'breached'
"""

SLA_WORST_BREACHES_SQL = f"""
WITH b AS ({SLA_BREACHES_SQL})
SELECT CAST(row_number() OVER (ORDER BY minutes_over DESC, ticket_id, target) AS INTEGER) AS rank,
       ticket_id, target, minutes_over
FROM b
ORDER BY minutes_over DESC, ticket_id, target
LIMIT 100
"""

FIRST_RESPONSE_TIME_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT priority, count(reply_minutes) AS tickets, avg(reply_minutes) AS mean_minutes,
       quantile_cont(reply_minutes, 0.5) AS median_minutes, quantile_cont(reply_minutes, 0.9) AS p90_minutes
FROM base WHERE reply_minutes IS NOT NULL
GROUP BY priority
"""

RESOLUTION_TIME_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT priority,
  count(full_res) AS full_tickets, avg(full_res) AS full_mean,
  quantile_cont(full_res, 0.5) AS full_median, quantile_cont(full_res, 0.9) AS full_p90,
  count(first_res) AS first_tickets, avg(first_res) AS first_mean,
  quantile_cont(first_res, 0.5) AS first_median, quantile_cont(first_res, 0.9) AS first_p90
FROM base WHERE is_resolved
GROUP BY priority
HAVING count(full_res) + count(first_res) > 0
"""

REOPEN_RATE_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
g AS (
  SELECT group_id, count_if(is_resolved OR reopens > 0) AS ever_resolved, count_if(reopens > 0) AS reopened
  FROM base WHERE reopens IS NOT NULL GROUP BY group_id
)
SELECT group_id, ever_resolved, reopened,
       CASE WHEN ever_resolved > 0 THEN reopened / ever_resolved END AS rate
FROM g
"""

GROUP_REASSIGNMENT_RATE_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
g AS (
  SELECT group_id, count(*) AS measured, count_if(group_stations > 1) AS reassigned
  FROM base WHERE group_stations IS NOT NULL GROUP BY group_id
)
SELECT group_id, measured, reassigned, reassigned / measured AS rate FROM g
"""

STORED_USERS_CTE = """
stored_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY updated_at DESC, run_id, page_no, pos) AS rn
    FROM user_records) x
  WHERE rn = 1
)
"""

AGENT_PRODUCTIVITY_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {STORED_USERS_CTE},
a AS (
  SELECT assignee_id, count(*) AS assigned, count_if(is_resolved) AS resolved
  FROM base WHERE assignee_id IS NOT NULL GROUP BY assignee_id
)
SELECT a.assignee_id, u.name, a.assigned, a.resolved, a.resolved / a.assigned AS ratio,
       CAST(dense_rank() OVER (ORDER BY a.resolved DESC) AS INTEGER) AS rank
FROM a LEFT JOIN stored_users u ON u.id = a.assignee_id
"""

PRODUCTIVITY_TREND_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
r AS (
  SELECT assignee_id, CAST(date_trunc('week', resolved_at) AS DATE) AS w
  FROM base WHERE assignee_id IS NOT NULL AND resolved_at IS NOT NULL
),
firsts AS (SELECT assignee_id, min(w) AS first_week FROM r GROUP BY assignee_id),
spine AS (
  SELECT f.assignee_id, CAST(g AS DATE) AS week_start
  FROM firsts f,
       generate_series(CAST(f.first_week AS TIMESTAMP), date_trunc('week', {_AS_OF}), INTERVAL 7 DAY) t(g)
),
series AS (
  SELECT s.assignee_id, s.week_start,
         (SELECT count(*) FROM r WHERE r.assignee_id = s.assignee_id AND r.w = s.week_start) AS resolved
  FROM spine s
)
SELECT assignee_id, week_start, resolved,
  resolved - lag(resolved) OVER (PARTITION BY assignee_id ORDER BY week_start) AS change,
  avg(resolved) OVER (PARTITION BY assignee_id ORDER BY week_start
                      ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS trailing_mean
FROM series
"""

AGENT_OPEN_WORKLOAD_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT assignee_id, count(*) AS open_tickets,
  count_if(status = 'new') AS new, count_if(status = 'open') AS open,
  count_if(status = 'pending') AS pending, count_if(status = 'hold') AS hold,
  min(created_at) AS oldest_created_at
FROM base WHERE NOT is_resolved
GROUP BY assignee_id
"""

CHANNEL_MIX_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT channel, count(*) AS tickets,
  count(*) / (SELECT count(*) FROM base) AS share,
  avg(reply_minutes) AS mean_reply_minutes,
  avg(CASE WHEN is_resolved THEN full_res END) AS mean_resolution_minutes
FROM base GROUP BY channel
"""

FIRST_CONTACT_RESOLUTION_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
c AS (
  SELECT channel, count(*) AS eligible, count_if(replies <= 1 AND reopens = 0) AS first_contact
  FROM base WHERE is_resolved AND replies IS NOT NULL AND reopens IS NOT NULL
  GROUP BY channel
)
SELECT channel, eligible, first_contact, first_contact / eligible AS rate FROM c
"""

KPI_DRILLDOWN_ROLLUP_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT CAST(grouping(group_id, priority) AS INTEGER) AS level, group_id, priority,
       count(*) AS tickets, count_if(is_resolved) AS resolved, avg(reply_minutes) AS mean_reply_minutes
FROM base GROUP BY ROLLUP (group_id, priority)
"""

KPI_DRILLDOWN_CUBE_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT CAST(grouping(channel, priority) AS INTEGER) AS level, channel, priority,
       count(*) AS tickets, count_if(is_resolved) AS resolved,
       avg(CASE WHEN is_resolved THEN full_res END) AS mean_resolution_minutes
FROM base GROUP BY CUBE (channel, priority)
"""

TOP_ORGANIZATIONS_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
o AS (
  SELECT organization_id, count(*) AS tickets, count_if(NOT is_resolved) AS open
  FROM base WHERE organization_id IS NOT NULL GROUP BY organization_id
)
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, organization_id) AS INTEGER) AS rank,
       organization_id, tickets, open
FROM o ORDER BY tickets DESC, organization_id LIMIT 20
"""

TAG_TREND_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
tt AS (
  SELECT DISTINCT ticket_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start, unnest(tags) AS tag
  FROM base
)
SELECT month_start, tag, count(*) AS tickets FROM tt WHERE tag IS NOT NULL GROUP BY month_start, tag
"""

TAG_COOCCURRENCE_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
tt AS (SELECT DISTINCT ticket_id, unnest(tags) AS tag FROM base),
t2 AS (SELECT * FROM tt WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tickets
FROM t2 a JOIN t2 b ON a.ticket_id = b.ticket_id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""

SLA_COMPLIANCE_BY_GROUP_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {SLA_OUTCOMES_CTE},
g AS (
  SELECT group_id, CAST(date_trunc('month', created_at) AS DATE) AS month_start, count(*) AS tickets,
    count_if(reply_outcome = 'met') AS reply_met, count_if(reply_outcome = 'breached') AS reply_breached,
    count_if(resolution_outcome = 'met') AS resolution_met,
    count_if(resolution_outcome = 'breached') AS resolution_breached
  FROM outcomes GROUP BY ALL
)
SELECT group_id, month_start, tickets, reply_met, reply_breached,
  CASE WHEN reply_met + reply_breached > 0 THEN reply_met / (reply_met + reply_breached) END AS reply_rate,
  resolution_met, resolution_breached,
  CASE WHEN resolution_met + resolution_breached > 0
       THEN resolution_met / (resolution_met + resolution_breached) END AS resolution_rate
FROM g
"""

FIRST_REPLY_BY_HOUR_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {SLA_OUTCOMES_CTE},
g AS (
  SELECT CAST(isodow(created_at) AS INTEGER) AS day_of_week, CAST(hour(created_at) AS INTEGER) AS hour,
    count(*) AS tickets, count_if(reply_outcome = 'met') AS reply_met,
    count_if(reply_outcome = 'breached') AS reply_breached, avg(reply_minutes) AS mean_reply_minutes
  FROM outcomes GROUP BY ALL
)
SELECT day_of_week, hour, tickets, reply_met, reply_breached,
  CASE WHEN reply_met + reply_breached > 0 THEN reply_met / (reply_met + reply_breached) END AS reply_rate,
  mean_reply_minutes
FROM g
"""
