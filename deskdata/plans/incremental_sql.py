"""Reference SQL (DuckDB dialect) for incremental refresh, used to test it.

Applying runs one by one must equal recomputing, after each run, the newest
feed row per id over all runs up to it.
"""

from deskdata.plans.warehouse_sql import FEED_CTE
from deskdata.sql_text import utc_naive

INCREMENTAL_UPSERT_TICKETS_SQL = utc_naive(
    f"""
WITH {FEED_CTE}
SELECT id, updated_at, status, run_id, page_no, pos FROM stored
""",
    "updated_at",
)

INCREMENTAL_UPSERT_USERS_SQL = utc_naive(
    f"""
WITH {FEED_CTE}
SELECT id, updated_at, active, role, run_id, page_no, pos FROM ustored
""",
    "updated_at",
)

AUDIT_LOG_SQL = f"""
WITH {FEED_CTE},
upto AS (
  SELECT r.run_id AS at_run, f.*
  FROM runs r JOIN feed f ON f.run_id <= r.run_id
),
state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY at_run, id ORDER BY updated_at DESC, run_id, page_no, pos) AS rn
    FROM upto) x
  WHERE rn = 1
),
sizes AS (
  SELECT r.run_id, count(s.id) AS n, coalesce(sum(len(s.tags)), 0) AS tag_rows
  FROM runs r LEFT JOIN state s ON s.at_run = r.run_id
  GROUP BY r.run_id
)
SELECT s.run_id, t.table_name, CASE WHEN r.aborted THEN 'skipped' ELSE 'applied' END AS outcome,
       CAST(CASE WHEN t.table_name = 'tags' THEN s.tag_rows ELSE s.n END AS BIGINT) AS rows_after
FROM sizes s JOIN runs r ON r.run_id = s.run_id
CROSS JOIN (VALUES ('tickets'), ('ticket_metrics'), ('via'), ('tags')) t(table_name)
"""
