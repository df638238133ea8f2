"""Streaming sources over landed tables.

A landed table is a Parquet dataset; new files appended to it are new
micro-batches. ``max_files_per_trigger`` bounds how much one micro-batch
takes, so a backlog is worked off in steady steps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deskdata.config import ensure_utc
from deskdata.schemas import LANDED


def stream_path(root: str, name: str) -> str:
    """The path a file stream watches for one landed table (a folder, or a single file)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    local = path.replace("file:", "")
    if "://" not in path and os.path.isfile(local):
        # a single file: a one-character class turns it into a pattern the file source accepts
        return path[:-1] + "[" + path[-1] + "]"
    return path


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of one landed table with its declared schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(LANDED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))
