"""Helpers for the reference SQL kept beside the jobs (DuckDB dialect)."""


def utc_naive(sql: str, *columns: str) -> str:
    """Return ``sql`` with the named TIMESTAMPTZ columns as UTC wall-clock TIMESTAMPs.

    Spark hands timestamps to Python as naive UTC values; the reference
    results use the same representation.
    """
    replaced = ", ".join(f'"{c}" AT TIME ZONE \'UTC\' AS "{c}"' for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM (\n{sql}\n) AS q"
