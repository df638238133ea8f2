"""Reference SQL (DuckDB dialect) for the warehouse tables, used to test them."""

from deskdata.sql_text import utc_naive

FEED_CTE = """
runs AS (
  SELECT run_id, bool_or(status NOT IN (200, 429)) AS aborted,
         min(CASE WHEN status = 200 AND end_of_stream THEN page_no END) AS end_page
  FROM landed_pages WHERE entity = 'tickets' GROUP BY run_id
),
ok_pages AS (
  SELECT lp.run_id, lp.page_no FROM landed_pages lp JOIN runs r ON r.run_id = lp.run_id
  WHERE lp.entity = 'tickets' AND lp.status = 200 AND NOT r.aborted
    AND (r.end_page IS NULL OR lp.page_no <= r.end_page)
),
feed AS (
  SELECT v.* FROM ticket_versions v JOIN ok_pages o ON o.run_id = v.run_id AND o.page_no = v.page_no
),
stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, run_id, page_no, pos) AS rn
    FROM feed) x
  WHERE rn = 1
),
uruns AS (
  SELECT run_id, min(CASE WHEN status NOT IN (200, 429) THEN page_no END) AS fail_page,
         min(CASE WHEN status = 200 AND has_more = false THEN page_no END) AS end_page
  FROM landed_pages WHERE entity = 'users' GROUP BY run_id
),
upages AS (
  SELECT lp.run_id, lp.page_no FROM landed_pages lp JOIN uruns r ON r.run_id = lp.run_id
  WHERE lp.entity = 'users' AND lp.status = 200
    AND (r.fail_page IS NULL OR lp.page_no < r.fail_page)
    AND (r.end_page IS NULL OR lp.page_no <= r.end_page)
),
ufeed AS (
  SELECT u.* FROM user_records u JOIN upages p ON p.run_id = u.run_id AND p.page_no = u.page_no
),
ustored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, run_id, page_no, pos) AS rn
    FROM ufeed) x
  WHERE rn = 1
)
"""

TICKETS_TABLE_SQL = utc_naive(
    f"""
WITH {FEED_CTE}
SELECT id, substring(url, 1, 255) AS url, substring(external_id, 1, 255) AS external_id,
  created_at, updated_at, generated_timestamp, substring(type, 1, 50) AS type,
  substring(subject, 1, 255) AS subject, substring(raw_subject, 1, 255) AS raw_subject, description,
  substring(priority, 1, 50) AS priority, substring(status, 1, 50) AS status,
  substring(recipient, 1, 255) AS recipient, requester_id, submitter_id, assignee_id, organization_id,
  group_id, forum_topic_id, problem_id, has_incidents, is_public, due_at, custom_status_id, brand_id,
  allow_channelback, allow_attachments, from_messaging_channel
FROM stored
""",
    "created_at", "updated_at", "due_at",
)

TICKET_METRICS_TABLE_SQL = utc_naive(
    f"""
WITH {FEED_CTE}
SELECT
  metric_set.agent_wait_time_in_minutes.business AS agent_wait_time_in_minutes_business,
  metric_set.agent_wait_time_in_minutes.calendar AS agent_wait_time_in_minutes_calendar,
  metric_set.assigned_at AS assigned_at,
  metric_set.assignee_stations AS assignee_stations,
  metric_set.assignee_updated_at AS assignee_updated_at,
  metric_set.first_resolution_time_in_minutes.business AS first_resolution_time_business,
  metric_set.first_resolution_time_in_minutes.calendar AS first_resolution_time_calendar,
  metric_set.full_resolution_time_in_minutes.business AS full_resolution_time_business,
  metric_set.full_resolution_time_in_minutes.calendar AS full_resolution_time_calendar,
  metric_set.group_stations AS group_stations,
  metric_set.initially_assigned_at AS initially_assigned_at,
  metric_set.latest_comment_added_at AS latest_comment_added_at,
  metric_set.on_hold_time_in_minutes.business AS on_hold_time_business,
  metric_set.on_hold_time_in_minutes.calendar AS on_hold_time_calendar,
  metric_set.reopens AS reopens,
  metric_set.replies AS replies,
  metric_set.reply_time_in_minutes.business AS reply_time_in_minutes_business,
  metric_set.reply_time_in_minutes.calendar AS reply_time_in_minutes_calendar,
  metric_set.requester_updated_at AS requester_updated_at,
  metric_set.requester_wait_time_in_minutes.business AS requester_wait_time_business,
  metric_set.requester_wait_time_in_minutes.calendar AS requester_wait_time_calendar,
  metric_set.solved_at AS solved_at,
  metric_set.status_updated_at AS status_updated_at,
  metric_set.ticket_id AS ticket_id,
  metric_set.created_at AS created_at,
  metric_set.updated_at AS updated_at,
  substring(metric_set.url, 1, 255) AS url
FROM stored
""",
    "assigned_at", "assignee_updated_at", "initially_assigned_at", "latest_comment_added_at", "requester_updated_at", "solved_at", "status_updated_at", "created_at", "updated_at",
)

TAGS_TABLE_SQL = f"""
WITH {FEED_CTE}
SELECT id AS ticket_id, substring(tag, 1, 255) AS tag
FROM (SELECT id, unnest(tags) AS tag FROM stored) x
"""

VIA_TABLE_SQL = f"""
WITH {FEED_CTE}
SELECT id AS ticket_id,
  substring(via.channel, 1, 50) AS channel,
  substring(via.source."from".channel, 1, 50) AS source_channel,
  substring(via.source."from".subject, 1, 255) AS source_subject,
  via.source."from".ticket_id AS source_ticket_id,
  substring(via.source.rel, 1, 50) AS rel,
  substring(via.source."from".name, 1, 255) AS source_from_name,
  substring(via.source."from".address, 1, 255) AS source_from_address,
  substring(via.source."to".name, 1, 255) AS source_to_name,
  substring(via.source."to".address, 1, 255) AS source_to_address
FROM stored
"""

USERS_TABLE_SQL = utc_naive(
    f"""
WITH {FEED_CTE}
SELECT id, substring(email, 1, 255) AS email, substring(name, 1, 255) AS name,
  substring(phone, 1, 50) AS phone, substring(photo.content_url, 1, 255) AS photo_url,
  substring(role, 1, 50) AS role, active, last_login_at
FROM ustored
""",
    "last_login_at",
)

FULL_REFRESH_FROM_FEED_SQL = f"""
WITH {FEED_CTE}
SELECT 'tickets' AS table_name, count(*) AS rows FROM stored
UNION ALL SELECT 'ticket_metrics', count(*) FROM stored
UNION ALL SELECT 'tags', count(*) FROM (SELECT unnest(tags) FROM stored) x
UNION ALL SELECT 'via', count(*) FROM stored
UNION ALL SELECT 'users', count(*) FROM ustored
"""

RECONCILE_COUNTS_SQL = f"""
WITH {FEED_CTE},
n AS (
  SELECT (SELECT count(DISTINCT id) FROM feed) AS tickets,
         (SELECT coalesce(sum(len(tags)), 0) FROM stored) AS tags,
         (SELECT count(DISTINCT id) FROM ufeed) AS users
),
checks(check_name, expected, actual) AS (
  SELECT 'tickets_rows', tickets, (SELECT count(*) FROM stored) FROM n
  UNION ALL SELECT 'ticket_metrics_rows', tickets, (SELECT count(*) FROM stored) FROM n
  UNION ALL SELECT 'via_rows', tickets, (SELECT count(*) FROM stored) FROM n
  UNION ALL SELECT 'tags_rows', tags, (SELECT count(*) FROM (SELECT unnest(tags) FROM stored) x) FROM n
  UNION ALL SELECT 'users_rows', users, (SELECT count(*) FROM ustored) FROM n
  UNION ALL SELECT 'orphan_metrics', 0, 0
  UNION ALL SELECT 'orphan_tags', 0, 0
  UNION ALL SELECT 'orphan_via', 0, 0
)
SELECT check_name AS "check", CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual,
       expected = actual AS ok, CAST(NULL AS BIGINT) AS change
FROM checks
"""
