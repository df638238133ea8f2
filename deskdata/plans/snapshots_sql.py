"""Reference SQL (DuckDB dialect) for the snapshot-file jobs, used to test them.

Typed projections are generated from the same column specs the jobs use:
a path whose JSON type is an object, array or null reads as NULL, other
values convert from their text, and text is cut to its width.
"""

from deskdata.schemas import TICKET_COLUMNS, USER_COLUMNS

_VALID = "(regexp_matches(content, '^[ \\t\\n\\r]*[\\[{]') AND json_valid(content))"

SNAPSHOT_VALIDITY_GATE_SQL = f"""
SELECT file_path, entity, coalesce({_VALID}, false) AS valid,
  CASE WHEN coalesce({_VALID}, false) THEN
    CAST(CASE WHEN json_type(content) = 'ARRAY' THEN json_array_length(content) ELSE 1 END AS BIGINT)
  END AS elements
FROM snapshot_files
"""

_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "boolean": "BOOLEAN", "timestamp": "TIMESTAMPTZ", "string": "VARCHAR"}


def _field(path: str, dtype: str, width: int | None) -> str:
    p = "$." + path
    kind = f"json_type(doc, '{p}')"
    text = f"json_extract_string(doc, '{p}')"
    value = text if dtype == "string" else f"TRY_CAST({text} AS {_SQL_TYPES[dtype]})"
    if dtype == "timestamp":
        value = f"({value}) AT TIME ZONE 'UTC'"
    if width:
        value = f"substring({value}, 1, {width})"
    return f"CASE WHEN {kind} IS NULL OR {kind} IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL ELSE {value} END"


def _documents(entity: str) -> str:
    return f"""
docs AS (
  SELECT file_path, CAST(generate_subscripts(arr, 1) - 1 AS BIGINT) AS pos, unnest(arr) AS doc
  FROM (
    SELECT file_path,
           CASE WHEN json_type(content) = 'ARRAY' THEN CAST(json_extract(content, '$[*]') AS JSON[])
                ELSE [CAST(content AS JSON)] END AS arr
    FROM snapshot_files WHERE entity = '{entity}' AND coalesce({_VALID}, false)
  ) x
)"""


SNAPSHOT_TICKET_SHRED_SQL = (
    f"WITH {_documents('tickets')}\nSELECT file_path, pos,\n  "
    + ",\n  ".join(f"{_field(c.path, c.type, c.width)} AS {c.name}" for c in TICKET_COLUMNS)
    + "\nFROM docs"
)

SNAPSHOT_USER_SHRED_SQL = (
    f"WITH {_documents('users')}\nSELECT file_path, pos,\n  "
    + ",\n  ".join(f"{_field(c.path, c.type, c.width)} AS {c.name}" for c in USER_COLUMNS)
    + "\nFROM docs"
)

LOAD_SNAPSHOT_FILES_SQL = f"""
WITH valid AS (SELECT * FROM snapshot_files WHERE coalesce({_VALID}, false)),
ids AS (
  SELECT file_path, TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) AS id
  FROM (SELECT file_path, unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS doc FROM valid)
),
newest AS (
  SELECT entity, arg_max(content, (landed_at, file_path)) AS content
  FROM valid
  WHERE file_path IN (SELECT file_path FROM ids GROUP BY file_path HAVING count(*) = count(DISTINCT id))
  GROUP BY entity
),
t AS (SELECT unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS doc FROM newest WHERE entity = 'tickets'),
u AS (SELECT unnest(CAST(json_extract(content, '$[*]') AS JSON[])) AS doc FROM newest WHERE entity = 'users'),
n AS (
  SELECT (SELECT count(*) FROM t) AS tickets,
         (SELECT coalesce(sum(CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN json_array_length(doc, '$.tags') END), 0)
          FROM t) AS tags,
         (SELECT count(*) FROM u) AS users
)
SELECT 'tickets' AS table_name, CAST(tickets AS BIGINT) AS rows FROM n
UNION ALL SELECT 'ticket_metrics', tickets FROM n
UNION ALL SELECT 'tags', tags FROM n
UNION ALL SELECT 'via', tickets FROM n
UNION ALL SELECT 'users', users FROM n
"""


def _landed(path: str, dtype: str, width: int | None) -> str:
    if dtype == "timestamp":
        return f"{path} AT TIME ZONE 'UTC'"
    return f"substring({path}, 1, {width})" if width else path


SNAPSHOT_FEED_AUDIT_SQL = (
    f"WITH d AS ({SNAPSHOT_TICKET_SHRED_SQL}),\nf AS (SELECT "
    + ", ".join(f"{_landed(c.path, c.type, c.width)} AS {c.name}" for c in TICKET_COLUMNS)
    + """ FROM (
  SELECT * FROM ticket_versions
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY run_id, page_no, pos) = 1) x)
SELECT file_path, pos, id, 'no_key' AS issue, NULL AS column_name FROM d WHERE id IS NULL OR updated_at IS NULL
UNION ALL
SELECT file_path, pos, id, 'unknown', NULL FROM d
WHERE id IS NOT NULL AND updated_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.id = d.id AND f.updated_at = d.updated_at)
"""
    + "".join(
        f"UNION ALL SELECT d.file_path, d.pos, d.id, 'differs', '{c.name}' FROM d JOIN f USING (id, updated_at) "
        f"WHERE d.{c.name} IS DISTINCT FROM f.{c.name}\n"
        for c in TICKET_COLUMNS
        if c.name not in ("id", "updated_at")
    )
)
