"""Reference SQL (DuckDB dialect) for skill gaps, KPI slices and restated months, used to test them."""

from deskdata.plans.kpis_sql import CURRENT_TICKETS_CTE, SLA_OUTCOMES_CTE

AGENT_SKILL_GAPS_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
names AS (
  SELECT id, name FROM user_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, run_id, page_no, pos) = 1
),
topic AS (
  SELECT DISTINCT ticket_id, assignee_id, full_res, coalesce(reopens, 0) > 0 AS reopened, tag
  FROM (SELECT *, unnest(tags) AS tag FROM base
        WHERE is_resolved AND assignee_id IS NOT NULL AND full_res IS NOT NULL) x
  WHERE tag IS NOT NULL
),
everyone AS (
  SELECT tag, median(full_res) AS m, avg(CAST(reopened AS INTEGER)) AS r FROM topic GROUP BY tag
)
SELECT t.assignee_id, t.tag, any_value(n.name) AS name, count(*) AS tickets,
  median(t.full_res) AS median_minutes, any_value(e.m) AS tag_median_minutes,
  CASE WHEN any_value(e.m) <> 0 THEN median(t.full_res) / any_value(e.m) END AS ratio,
  avg(CAST(t.reopened AS INTEGER)) AS reopen_rate, any_value(e.r) AS tag_reopen_rate
FROM topic t JOIN everyone e USING (tag) LEFT JOIN names n ON n.id = t.assignee_id
GROUP BY t.assignee_id, t.tag
"""

_SLICES = {
    "priority": "lower(trim(priority))",
    "type": "type",
    "channel": "via.channel",
    "group": "CAST(group_id AS VARCHAR)",
    "assignee": "CAST(assignee_id AS VARCHAR)",
    "organization": "CAST(organization_id AS VARCHAR)",
    "brand": "CAST(brand_id AS VARCHAR)",
    "month": "strftime(created_at AT TIME ZONE 'UTC', '%Y-%m')",
}

KPI_SLICES_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
t AS (
  SELECT c.*, c.status IN ('solved', 'closed') AS done,
    c.metric_set.reply_time_in_minutes.business AS reply,
    CASE WHEN c.status IN ('solved', 'closed')
         THEN c.metric_set.full_resolution_time_in_minutes.business END AS resolution,
    coalesce(s.reply_target_minutes, low.reply_target_minutes) AS reply_target,
    coalesce(s.resolution_target_minutes, low.resolution_target_minutes) AS resolution_target
  FROM cur c LEFT JOIN sla_targets s ON s.priority = lower(trim(c.priority))
  CROSS JOIN (SELECT * FROM sla_targets WHERE priority = 'low') low
  WHERE c.status <> 'deleted'
),
cells AS (
  {" UNION ALL ".join(f"SELECT '{d}' AS dimension, {v} AS value, * FROM t" for d, v in _SLICES.items())}
  UNION ALL SELECT 'tag', tag, x.* EXCLUDE (tag) FROM (
    SELECT *, unnest(CASE WHEN coalesce(len(list_distinct(tags)), 0) = 0 THEN [NULL]
                          ELSE list_distinct(tags) END) AS tag FROM t) x
)
SELECT dimension, value, count(*) AS tickets, count(*) FILTER (done) AS resolved,
    count(*) FILTER (reply <= reply_target) AS reply_met,
    count(*) FILTER (reply > reply_target) AS reply_breached,
    count(*) FILTER (reply <= reply_target) / nullif(count(reply), 0) AS reply_rate,
    count(*) FILTER (resolution <= resolution_target) AS resolution_met,
    count(*) FILTER (resolution > resolution_target) AS resolution_breached,
    count(*) FILTER (resolution <= resolution_target) / nullif(count(resolution), 0) AS resolution_rate,
    avg(reply) AS mean_reply_minutes
  FROM cells GROUP BY dimension, value
"""

KPI_RESTATEMENT_SQL = """
WITH known AS (
  SELECT v.id, v.run_id, v.page_no, v.pos, v.status, v.created_at AT TIME ZONE 'UTC' AS created_at,
    v.updated_at AT TIME ZONE 'UTC' AS updated_at,
    coalesce(v.metric_set.solved_at, v.updated_at) AT TIME ZONE 'UTC' AS resolved_at,
    p.known_at AT TIME ZONE 'UTC' AS known_at
  FROM ticket_versions v JOIN (
    SELECT run_id, page_no, min(fetched_at) AS known_at FROM landed_pages WHERE entity = 'tickets' GROUP BY ALL
  ) p USING (run_id, page_no)
),
months AS (
  SELECT m, m + INTERVAL 1 MONTH AS e FROM (
    SELECT unnest(generate_series(date_trunc('month', min(known_at) - INTERVAL 1 MICROSECOND)::TIMESTAMP,
                                  date_trunc('month', max(updated_at))::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM known) x
),
chosen AS (
  SELECT * FROM months JOIN known ON updated_at <= e
  CROSS JOIN (VALUES ('reported'), ('actual')) w(seen)
  WHERE seen = 'actual' OR known_at <= e
  QUALIFY row_number() OVER (PARTITION BY m, seen, id ORDER BY updated_at DESC, run_id, page_no, pos) = 1
),
facts AS (
  SELECT m, seen, created_at >= m AND created_at < e AS created,
    status IN ('solved', 'closed') AND resolved_at >= m AND resolved_at < e AS resolved,
    status NOT IN ('solved', 'closed') AS is_open
  FROM chosen WHERE status <> 'deleted'
)
SELECT CAST(m AS DATE) AS month_start,
  count(*) FILTER (created AND seen = 'reported') AS created_reported,
  count(*) FILTER (created AND seen = 'actual') AS created_actual,
  count(*) FILTER (resolved AND seen = 'reported') AS resolved_reported,
  count(*) FILTER (resolved AND seen = 'actual') AS resolved_actual,
  count(*) FILTER (is_open AND seen = 'reported') AS open_reported,
  count(*) FILTER (is_open AND seen = 'actual') AS open_actual
FROM months LEFT JOIN facts USING (m) GROUP BY m
"""

SLA_CHANGE_DRIVERS_SQL = f"""
WITH {CURRENT_TICKETS_CTE}, {SLA_OUTCOMES_CTE},
counted AS (
  SELECT o.target, o.met, CAST(date_trunc('month', c.created_at AT TIME ZONE 'UTC') AS DATE) AS m, c.*
  FROM (SELECT ticket_id, 'reply' AS target, reply_outcome = 'met' AS met FROM outcomes WHERE reply_outcome IN ('met', 'breached')
        UNION ALL
        SELECT ticket_id, 'resolution', resolution_outcome = 'met' FROM outcomes WHERE resolution_outcome IN ('met', 'breached')) o
  JOIN cur c ON c.id = o.ticket_id
),
cells AS (
  SELECT target, m, dimension, value, count(*) AS n, avg(CAST(met AS INTEGER)) AS r FROM (
    {" UNION ALL ".join(f"SELECT target, m, met, '{d}' AS dimension, {v} AS value FROM counted" for d, v in _SLICES.items() if d != "month")}
  ) x GROUP BY ALL
),
months AS (SELECT target, m, count(*) AS n, avg(CAST(met AS INTEGER)) AS r FROM counted GROUP BY ALL),
pairs AS (
  SELECT a.target, a.m, b.m AS before, a.n AS n1, a.r AS all1, b.n AS n0, b.r AS all0
  FROM months a JOIN months b ON a.target = b.target AND b.m = a.m - INTERVAL 1 MONTH
),
seen AS (
  SELECT DISTINCT p.*, c.dimension, c.value FROM pairs p JOIN cells c ON c.target = p.target AND c.m IN (p.m, p.before)
),
effects AS (
  SELECT s.*, coalesce(x.n, 0) AS tickets, coalesce(x.n, 0) / s.n1 AS w1, coalesce(y.n, 0) / s.n0 AS w0,
    coalesce(x.r, y.r) AS r1, coalesce(y.r, x.r) AS r0
  FROM seen s
  LEFT JOIN cells x ON x.target = s.target AND x.m = s.m AND x.dimension = s.dimension AND x.value IS NOT DISTINCT FROM s.value
  LEFT JOIN cells y ON y.target = s.target AND y.m = s.before AND y.dimension = s.dimension AND y.value IS NOT DISTINCT FROM s.value
)
SELECT target, m AS month_start, dimension, value, tickets, round(all1 - all0, 9) AS change,
  round((r1 - r0) * (w0 + w1) / 2, 9) AS rate_effect, round((w1 - w0) * (r0 + r1 - all0 - all1) / 2, 9) AS mix_effect
FROM effects
"""
