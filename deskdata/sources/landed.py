"""Readers for the landed tables.

Each landed table is a Parquet dataset named after the table under a landing
root. Reading applies the declared schema, so a missing optional column reads
as NULL instead of breaking the plan, and Parquet gets to prune columns and
nested fields and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskdata.config import ensure_utc
from deskdata.schemas import LANDED


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))


def ticket_versions(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "ticket_versions")


def user_records(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "user_records")


def landed_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "landed_pages")


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "snapshot_files")


def ticket_groups(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "ticket_groups")


def sla_targets(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "sla_targets")
