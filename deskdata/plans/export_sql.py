"""Reference SQL (DuckDB dialect) for the export job's outputs, used to test it.

The SQL joins records to their status-200 responses page by page, the
plainest reading of which records a run delivered.
"""

from deskdata.sql_text import utc_naive

PAGE_CHAIN_AUDIT_SQL = """
WITH p AS (
  SELECT *, status = 200 AND CASE WHEN entity = 'tickets' THEN coalesce(end_of_stream, false)
                                  ELSE has_more = false END AS term
  FROM landed_pages
),
tot AS (
  SELECT run_id, entity, count(*) AS pages, count_if(status = 429) AS throttles,
         coalesce(sum(CASE WHEN status = 429 THEN coalesce(retry_after, 0) END), 0) AS retry_seconds,
         coalesce(bool_or(term), false) AS has_terminal,
         min(CASE WHEN term THEN page_no END) AS end_page,
         bool_or(status NOT IN (200, 429)) AS failed
  FROM p GROUP BY run_id, entity
),
ok AS (
  SELECT run_id, entity, page_no, request_cursor, record_count,
         lag(next_cursor) OVER w AS prev_next, row_number() OVER w AS rn
  FROM p WHERE status = 200
  WINDOW w AS (PARTITION BY run_id, entity ORDER BY page_no)
),
ch AS (
  SELECT ok.run_id, ok.entity,
         count_if(rn > 1 AND request_cursor IS DISTINCT FROM prev_next) AS cursor_breaks,
         sum(record_count) AS records
  FROM ok JOIN tot ON ok.run_id = tot.run_id AND ok.entity = tot.entity
  WHERE tot.end_page IS NULL OR ok.page_no <= tot.end_page
  GROUP BY ok.run_id, ok.entity
)
SELECT tot.run_id, tot.entity, tot.pages, tot.throttles, CAST(tot.retry_seconds AS BIGINT) AS retry_seconds,
       coalesce(ch.cursor_breaks, 0) AS cursor_breaks, tot.has_terminal,
       CAST(coalesce(ch.records, 0) AS BIGINT) AS records,
       CASE WHEN tot.failed THEN 'failed'
            WHEN coalesce(ch.cursor_breaks, 0) > 0 OR NOT tot.has_terminal THEN 'incomplete'
            ELSE 'complete' END AS verdict
FROM tot LEFT JOIN ch ON ch.run_id = tot.run_id AND ch.entity = tot.entity
"""

TICKET_EXPORT_ROWS_CTE = """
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
scanned AS (
  SELECT v.* FROM ticket_versions v JOIN ok_pages o ON o.run_id = v.run_id AND o.page_no = v.page_no
  WHERE v.updated_at >= to_timestamp(1546300800)
),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id, updated_at ORDER BY page_no, pos) AS rn
    FROM scanned) x
  WHERE rn = 1
)
"""

FETCH_TICKET_EXPORT_SQL = utc_naive(
    f"""
WITH {TICKET_EXPORT_ROWS_CTE}
SELECT run_id, id, updated_at, page_no, pos FROM kept
""",
    "updated_at",
)

USER_EXPORT_ROWS_CTE = """
uruns AS (
  SELECT run_id, arg_min(status, page_no) AS first_status,
         min(CASE WHEN status NOT IN (200, 429) THEN page_no END) AS fail_page,
         min(CASE WHEN status = 200 AND has_more = false THEN page_no END) AS end_page
  FROM landed_pages WHERE entity = 'users' GROUP BY run_id
),
upages AS (
  SELECT lp.run_id, lp.page_no FROM landed_pages lp JOIN uruns r ON r.run_id = lp.run_id
  WHERE lp.entity = 'users' AND lp.status = 200 AND r.first_status = 200
    AND (r.fail_page IS NULL OR lp.page_no < r.fail_page)
    AND (r.end_page IS NULL OR lp.page_no <= r.end_page)
),
taken AS (
  SELECT u.* FROM user_records u JOIN upages p ON p.run_id = u.run_id AND p.page_no = u.page_no
)
"""

FETCH_USER_EXPORT_SQL = f"""
WITH {USER_EXPORT_ROWS_CTE}
SELECT run_id, page_no, pos, id FROM taken
"""

USER_KEY_COLLISIONS_SQL = f"""
WITH {USER_EXPORT_ROWS_CTE}
SELECT run_id, id, count(*) AS occurrences FROM taken
GROUP BY run_id, id HAVING count(*) > 1 OR id IS NULL
"""

TICKET_KEY_COLLISIONS_SQL = utc_naive(
    f"""
WITH {TICKET_EXPORT_ROWS_CTE}
SELECT run_id, id, count(*) AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM kept GROUP BY run_id, id HAVING count(*) > 1
""",
    "first_updated_at", "last_updated_at",
)
