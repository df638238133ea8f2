"""Reference SQL (DuckDB dialect) for the whole scheduled refresh, used to test it."""

from deskdata.plans.export_sql import TICKET_EXPORT_ROWS_CTE, USER_EXPORT_ROWS_CTE

REFRESH_CYCLE_SQL = f"""
WITH {TICKET_EXPORT_ROWS_CTE}, {USER_EXPORT_ROWS_CTE},
documents AS (
  SELECT 'tickets' AS entity, run_id, page_no, pos, id, updated_at FROM kept
  UNION ALL SELECT 'users', run_id, page_no, pos, id, updated_at FROM taken
  UNION ALL SELECT 'groups', NULL, 0, 0, id, updated_at FROM ticket_groups
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entity, id ORDER BY updated_at DESC, run_id, page_no, pos) AS place FROM documents
),
counted AS (
  SELECT entity, run_id, count(*) AS documents, count(*) FILTER (place = 1) AS stored FROM ranked GROUP BY ALL
),
every AS (
  SELECT 'tickets' AS entity, run_id, NOT aborted AS loaded FROM runs
  UNION ALL SELECT 'users', run_id, first_status = 200 FROM uruns
  UNION ALL SELECT 'groups', NULL, true
)
SELECT e.entity, e.run_id, CASE WHEN loaded THEN 'loaded' ELSE 'skipped' END AS outcome,
       coalesce(documents, 0) AS documents, coalesce(stored, 0) AS stored
FROM every e LEFT JOIN counted c ON c.entity = e.entity AND c.run_id IS NOT DISTINCT FROM e.run_id
"""
