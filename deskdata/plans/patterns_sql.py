"""Reference SQL (DuckDB dialect) for cross-ticket patterns, used to test them.

Graph results are computed by recursive walks, the plainest statement of
reachability.
"""

from deskdata.plans.kpis_sql import CURRENT_TICKETS_CTE

REPEAT_CONTACTS_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
seq AS (
  SELECT requester_id, created_at,
         lag(created_at) OVER (PARTITION BY requester_id ORDER BY created_at, ticket_id) AS prev
  FROM base
),
agg AS (
  SELECT requester_id, count(*) AS tickets,
         count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(created_at) - epoch_us(prev) <= 168 * 3600000000) AS repeats
  FROM seq GROUP BY requester_id
)
SELECT requester_id, tickets, repeats, repeats / tickets AS rate FROM agg WHERE tickets >= 2
"""

DUPLICATE_TICKET_CANDIDATES_SQL = f"""
WITH {CURRENT_TICKETS_CTE},
subj AS (
  SELECT b.ticket_id, b.requester_id, b.created_at,
         lower(nfc_normalize(trim(regexp_replace(c.subject, '\\s+', ' ', 'g')))) AS ns
  FROM base b JOIN cur c ON c.id = b.ticket_id
),
seq AS (
  SELECT *, lag(ticket_id) OVER w AS prev_id, lag(created_at) OVER w AS prev_at
  FROM subj WHERE ns IS NOT NULL AND ns <> ''
  WINDOW w AS (PARTITION BY requester_id, ns ORDER BY created_at, ticket_id)
)
SELECT ticket_id, prev_id AS duplicate_of, requester_id,
       CAST(floor((epoch_us(created_at) - epoch_us(prev_at)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM seq
WHERE prev_id IS NOT NULL AND epoch_us(created_at) - epoch_us(prev_at) <= 24 * 3600000000
"""

FOLLOWUP_CHAINS_SQL = f"""
WITH RECURSIVE {CURRENT_TICKETS_CTE},
links AS (
  SELECT id AS node, via.source."from".ticket_id AS parent FROM cur
  WHERE via.source.rel = 'follow_up' AND via.source."from".ticket_id <> id
    AND via.source."from".ticket_id IN (SELECT id FROM cur)
),
walk(node, hop, depth) AS (
  SELECT node, parent, 1 FROM links
  UNION ALL
  SELECT w.node, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.node = w.hop
  WHERE w.depth < 2 * (SELECT count(*) FROM links) + 2
),
ends AS (SELECT node, hop AS root, depth FROM walk WHERE hop NOT IN (SELECT node FROM links)),
cyc AS (
  SELECT node, min(hop) AS root FROM walk
  WHERE node NOT IN (SELECT node FROM ends) AND depth > (SELECT count(*) FROM links)
  GROUP BY node
)
SELECT node AS ticket_id, root AS root_id, CAST(depth AS INTEGER) AS depth FROM ends
UNION ALL
SELECT node, root, CAST(NULL AS INTEGER) FROM cyc
"""

INCIDENT_PROBLEM_CLUSTERS_SQL = f"""
WITH RECURSIVE {CURRENT_TICKETS_CTE},
raw AS (
  SELECT id AS a, problem_id AS b FROM cur
  UNION ALL
  SELECT id, via.source."from".ticket_id FROM cur WHERE via.source.rel = 'follow_up'
),
e1 AS (SELECT a, b FROM raw WHERE b IS NOT NULL AND b <> a AND b IN (SELECT id FROM cur)),
e AS (SELECT a, b FROM e1 UNION SELECT b, a FROM e1),
reach(node, other) AS (
  SELECT a, b FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
),
comp AS (SELECT node, least(node, min(other)) AS component FROM reach GROUP BY node)
SELECT node AS ticket_id, component AS component_id,
       count(*) OVER (PARTITION BY component) AS component_size
FROM comp
"""

RECURRING_ISSUES_SQL = rf"""
WITH {CURRENT_TICKETS_CTE},
issues AS (
  SELECT *, array_to_string(list_filter(
      string_split_regex(lower(nfc_normalize(subject)), '[^\p{{L}}\p{{M}}\p{{N}}]+'),
      lambda w: w <> '' AND NOT regexp_matches(w, '\p{{N}}')), ' ') AS issue
  FROM cur WHERE status <> 'deleted'
)
SELECT issue, count(*) AS tickets, count(DISTINCT requester_id) AS requesters,
  min(created_at) AT TIME ZONE 'UTC' AS first_created_at, max(created_at) AT TIME ZONE 'UTC' AS last_created_at,
  count(*) FILTER (status NOT IN ('solved', 'closed')) AS open_tickets,
  count(*) FILTER (problem_id IS NULL) AS unlinked,
  CAST(coalesce(sum(metric_set.full_resolution_time_in_minutes.calendar)
    FILTER (status IN ('solved', 'closed')), 0) AS BIGINT) AS resolution_minutes
FROM issues WHERE issue <> '' GROUP BY issue HAVING count(*) >= 2
"""
