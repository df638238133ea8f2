"""Build small landing folders from rows written out in a test."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from deskdata.schemas import LANDED


def write_landing(spark: SparkSession, root: str, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows (missing fields NULL) with the declared landed schema."""
    os.makedirs(root, exist_ok=True)
    for name, rows in tables.items():
        schema = T._parse_datatype_string(LANDED[name])
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def page(run_id, page_no, status=200, entity="tickets", **kw):
    from datetime import datetime, timezone

    base = {
        "run_id": run_id,
        "entity": entity,
        "page_no": page_no,
        "status": status,
        "fetched_at": datetime(2024, 1, 1, tzinfo=timezone.utc),
    }
    base.update(kw)
    return base


def ticket(run_id, page_no, pos, id, updated_at, **kw):
    from datetime import datetime, timezone

    row = {
        "run_id": run_id,
        "page_no": page_no,
        "pos": pos,
        "id": id,
        "updated_at": updated_at,
        "created_at": kw.pop("created_at", datetime(2024, 1, 1, tzinfo=timezone.utc)),
        "url": f"https://desk.example/{id}",
        "status": kw.pop("status", "open"),
        "requester_id": kw.pop("requester_id", 1),
    }
    row.update(kw)
    return row
