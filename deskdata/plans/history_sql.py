"""Reference SQL (DuckDB dialect) for version history and feed quality, used to test them."""

from deskdata.sql_text import utc_naive

_AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def _versions(table: str) -> str:
    return f"""
v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY run_id, page_no, pos) AS rn
    FROM {table}) x
  WHERE rn = 1
),
h AS (
  SELECT *, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
  FROM v
)"""


TICKET_VERSION_HISTORY_SQL = utc_naive(
    f"""
WITH {_versions('ticket_versions')}
SELECT id, valid_from, valid_to, valid_to IS NULL AS is_current, status, priority, assignee_id, group_id
FROM h
""",
    "valid_from", "valid_to",
)

USER_VERSION_HISTORY_SQL = utc_naive(
    f"""
WITH {_versions('user_records')}
SELECT id, valid_from, valid_to, valid_to IS NULL AS is_current, email, name, role, active, last_login_at
FROM h
""",
    "valid_from", "valid_to", "last_login_at",
)

STATUS_DURATIONS_SQL = f"""
WITH {_versions('ticket_versions')}
SELECT id AS ticket_id, status,
  CAST(sum(floor((epoch_us(coalesce(valid_to, {_AS_OF})) - epoch_us(valid_from)) / 1000000.0)) AS BIGINT) AS seconds,
  count(*) AS versions
FROM h GROUP BY id, status
"""

HISTORICAL_BACKLOG_SQL = utc_naive(
    f"""
WITH {_versions('ticket_versions')},
moments AS (
  SELECT DISTINCT m FROM (
    SELECT g AS m
    FROM (SELECT min(updated_at) AS f FROM ticket_versions) s,
         generate_series(date_trunc('month', s.f) + INTERVAL 1 MONTH, {_AS_OF}, INTERVAL 1 MONTH) t(g)
    UNION ALL SELECT {_AS_OF}
  ) x
),
inforce AS (
  SELECT m, id, arg_max_null(status, updated_at) AS st
  FROM moments JOIN v ON v.updated_at <= m
  GROUP BY m, id
)
SELECT m AS moment, count_if(coalesce(st IN ('new', 'open', 'pending', 'hold'), false)) AS open_tickets
FROM moments LEFT JOIN inforce USING (m)
GROUP BY m
""",
    "moment",
)

LATE_VERSION_REPORT_SQL = """
SELECT r.run_id, count(*) AS records,
  count_if(coalesce(r.updated_at < (SELECT max(o.updated_at) FROM ticket_versions o
                                    WHERE o.id = r.id AND o.run_id < r.run_id), false)) AS out_of_order
FROM ticket_versions r
GROUP BY r.run_id
"""

FEED_FRESHNESS_SQL = """
WITH lagged AS (
  SELECT v.run_id, (epoch_us(p.fetched_at) - epoch_us(v.updated_at)) / 60000000.0 AS lag
  FROM ticket_versions v
  JOIN landed_pages p ON p.run_id = v.run_id AND p.page_no = v.page_no AND p.entity = 'tickets'
)
SELECT run_id, count(*) AS records, quantile_cont(lag, 0.5) AS median_lag_minutes,
       max(lag) AS max_lag_minutes, count_if(lag > 1440) AS late_records
FROM lagged GROUP BY run_id
"""

AGENT_HANDLE_TIME_SQL = f"""
WITH {_versions('ticket_versions')},
held AS (
  SELECT id, assignee_id, status,
    CAST(floor((epoch_us(least(coalesce(valid_to, {_AS_OF}), {_AS_OF})) - epoch_us(valid_from)) / 1000000.0) AS BIGINT) AS s
  FROM h
  WHERE assignee_id IS NOT NULL AND status IN ('new', 'open', 'pending', 'hold') AND valid_from < {_AS_OF}
)
SELECT assignee_id, count(DISTINCT id) AS tickets, CAST(sum(s) AS BIGINT) AS handle_seconds,
  CAST(sum(CASE WHEN status = 'new' THEN s ELSE 0 END) AS BIGINT) AS new_seconds,
  CAST(sum(CASE WHEN status = 'open' THEN s ELSE 0 END) AS BIGINT) AS open_seconds,
  CAST(sum(CASE WHEN status = 'pending' THEN s ELSE 0 END) AS BIGINT) AS pending_seconds,
  CAST(sum(CASE WHEN status = 'hold' THEN s ELSE 0 END) AS BIGINT) AS hold_seconds,
  sum(s) / count(DISTINCT id) / 3600.0 AS mean_handle_hours
FROM held GROUP BY assignee_id
"""

BACKLOG_BY_GROUP_HISTORY_SQL = utc_naive(
    f"""
WITH {_versions('ticket_versions')},
moments AS (
  SELECT DISTINCT m FROM (
    SELECT g AS m
    FROM (SELECT min(updated_at) AS f FROM ticket_versions) s,
         generate_series(date_trunc('month', s.f) + INTERVAL 1 MONTH, {_AS_OF}, INTERVAL 1 MONTH) t(g)
    UNION ALL SELECT {_AS_OF}
  ) x
),
groups AS (
  SELECT DISTINCT group_id FROM v
  WHERE status IN ('new', 'open', 'pending', 'hold') AND updated_at <= {_AS_OF}
),
inforce AS (
  SELECT m, id, arg_max_null(status, updated_at) AS st, arg_max_null(group_id, updated_at) AS g
  FROM moments JOIN v ON v.updated_at <= m
  GROUP BY m, id
)
SELECT groups.group_id, moments.m AS moment,
  (SELECT count(*) FROM inforce i
   WHERE i.m = moments.m AND i.g IS NOT DISTINCT FROM groups.group_id
     AND i.st IN ('new', 'open', 'pending', 'hold')) AS open_tickets
FROM groups, moments
""",
    "moment",
)

TICKET_JOURNEYS_SQL = f"""
WITH {_versions('ticket_versions')},
numbered AS (
  SELECT *, sum(CASE WHEN same THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY valid_from) AS stay FROM (
    SELECT *, coalesce(row_number() OVER w > 1 AND status IS NOT DISTINCT FROM lag(status) OVER w
                       AND group_id IS NOT DISTINCT FROM lag(group_id) OVER w, false) AS same
    FROM h WINDOW w AS (PARTITION BY id ORDER BY valid_from)) x
),
stays AS (
  SELECT id, stay, any_value(status) AS status, min(group_id) AS group_id, epoch_us(min(valid_from)) AS start_us
  FROM numbered GROUP BY id, stay
),
steps AS (
  SELECT a.id, a.status, a.group_id, b.status AS next_status, b.group_id AS next_group_id,
    (coalesce(b.start_us, epoch_us({_AS_OF})) - a.start_us) / 1000000.0 AS seconds
  FROM stays a LEFT JOIN stays b ON b.id = a.id AND b.stay = a.stay + 1
)
SELECT status, group_id, next_status, next_group_id, count(*) AS stays, count(DISTINCT id) AS tickets,
  median(seconds) AS median_seconds, sum(seconds) AS total_seconds
FROM steps GROUP BY ALL
"""

HISTORICAL_STAR_MODEL_SQL = utc_naive(
    f"""
WITH {_versions('ticket_versions')},
users AS (
  SELECT id, updated_at AS valid_from, organization_id, role, active FROM user_records
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY run_id, page_no, pos) = 1
),
chosen AS (
  SELECT t.id AS ticket_id, t.updated_at AS at, u.*
  FROM (SELECT id, updated_at, unnest([requester_id, assignee_id]) AS person FROM v) t JOIN users u ON u.id = t.person
  QUALIFY row_number() OVER (PARTITION BY t.id, t.updated_at, u.id
    ORDER BY u.valid_from <= t.updated_at DESC,
             CASE WHEN u.valid_from <= t.updated_at THEN -epoch_us(u.valid_from) ELSE epoch_us(u.valid_from) END) = 1
)
SELECT h.id AS ticket_id, h.valid_from, h.valid_to, h.status, h.priority, h.group_id,
  h.requester_id, r.valid_from AS requester_valid_from, r.organization_id AS requester_organization_id,
  h.assignee_id, a.valid_from AS assignee_valid_from, a.role AS assignee_role, a.active AS assignee_active
FROM h
LEFT JOIN chosen r ON r.ticket_id = h.id AND r.at = h.valid_from AND r.id = h.requester_id
LEFT JOIN chosen a ON a.ticket_id = h.id AND a.at = h.valid_from AND a.id = h.assignee_id
""",
    "valid_from", "valid_to", "requester_valid_from", "assignee_valid_from",
)
