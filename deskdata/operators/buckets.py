"""Keyed tables of which a change rewrites only the parts it touches.

Rows are dealt into a fixed number of buckets by a hash of their key. A batch
reads the buckets of its own keys, writes them anew in a folder of its own,
and lists them in a log; the newest listing of a bucket counts. What a batch
writes is therefore bounded by the buckets it touches, not by the table, and
listing is one small write, so a batch counts either whole or not at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.operators.publish import read_if_present

LOG = "turn bigint, batch string, version string, bucket int, figures map<string, bigint>"
#: The listing of a batch that touched no bucket.
NO_BUCKET = -1


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def logged(spark: SparkSession, target: str) -> DataFrame:
    """Every batch in the order applied (``turn``), with its version, buckets and figures."""
    found = read_if_present(spark, f"{target}/_log", LOG)
    return spark.createDataFrame([], LOG) if found is None else found


def log_versions(spark: SparkSession, target: str, versions: list[tuple[str, list[int], dict[str, dict[str, int]]]]) -> None:
    """Make written versions count, all their buckets and the figures of their batches in one write."""
    turn = logged(spark, target).agg(F.max("turn")).first()[0] or 0
    rows = []
    for version, buckets, batches in versions:
        for batch, figures in batches.items():
            turn += 1
            rows.append((turn, batch, version, NO_BUCKET, figures))
        rows += [(turn, rows[-1][1], version, b, None) for b in buckets]
    spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{target}/_log")


def log_batches(spark: SparkSession, target: str, version: str, buckets: list[int], batches: dict[str, dict[str, int]]) -> None:
    """Make one written version count."""
    log_versions(spark, target, [(version, buckets, batches)])


def write_buckets(df: DataFrame, target: str, name: str, version: str) -> None:
    """Write the buckets of ``df`` (column ``bucket``), one file each; they count once their version is logged."""
    df.repartition("bucket").write.partitionBy("bucket").parquet(f"{target}/{name}/v={version}")


def read_version(spark: SparkSession, target: str, name: str, schema: str, version: str) -> DataFrame:
    """The buckets that one version wrote, logged or not."""
    return spark.read.schema(f"{schema}, bucket int").parquet(f"{target}/{name}/v={version}")


def read_buckets(spark: SparkSession, target: str, name: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
    """The current rows of table ``name``, of all buckets or of some, with their ``bucket``."""
    log = logged(spark, target).filter(F.col("bucket") != NO_BUCKET)
    if buckets is not None:
        log = log.filter(F.col("bucket").isin(buckets))
    newest = log.groupBy("bucket").agg(F.max_by("version", "turn").alias("version"))
    held = {r["version"]: r["buckets"] for r in newest.groupBy("version").agg(F.collect_list("bucket").alias("buckets")).collect()}
    if not held:
        return spark.createDataFrame([], f"{schema}, bucket int")
    base = f"{target}/{name}"
    rows = spark.read.schema(f"{schema}, v string, bucket int").option("basePath", base).parquet(*[f"{base}/v={v}" for v in held])
    current = reduce(lambda a, b: a | b, [(F.col("v") == v) & F.col("bucket").isin(own) for v, own in held.items()])
    return rows.filter(current).drop("v")
