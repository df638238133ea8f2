"""Run reference SQL in DuckDB over landed tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_tuple") and not isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches(df, sql: str, folder: str, columns: list[str] | None = None) -> None:
    """The Spark DataFrame and the SQL return the same bag of rows."""
    cols, expected = duck_rows(sql, folder)
    got_cols = columns or df.columns
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.select(*got_cols).collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_same(x, y) for x, y in zip(g, e)), f"\n got {g}\n exp {e}"
