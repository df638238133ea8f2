"""All-or-nothing replacement of a set of tables.

Parquet has no transactions, and a table cannot be overwritten while it is
read, so a refresh writes every table of a new version under
``<target>/v=<version>/<table>`` and only then appends the version's row
counts to ``<target>/_manifest``. Readers take the newest version listed in
the manifest; a version that failed half-way is never listed, so the
previous tables stay current. Each write is a Spark job whose output commit
is atomic, so lost executors only cost retried tasks.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """A refresh found data that must not be published."""


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A stored table, or None before its first rows were written.

    Only a missing or still empty folder counts as "not yet"; any other
    failure to read is raised, so that an unreadable store is never taken for
    an empty one.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` unless a complete write of ``path`` exists.

    A write that failed leaves a folder without the marker of success, and is
    done again. Nothing is deleted.
    """
    spark = df.sparkSession
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        df.write.mode("append").parquet(path)


def new_version() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def table_counts(spark: SparkSession, base: str, names) -> DataFrame:
    """Rows per written table, read back from storage."""
    parts = [
        spark.read.parquet(f"{base}/{n}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), "rows"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def write_version(tables: dict[str, DataFrame], target: str, version: str | None = None) -> str:
    """Write every table of a new, unpublished version; return its folder."""
    version = version or new_version()
    base = f"{target}/v={version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    return base


def publish(spark: SparkSession, target: str, base: str, names, counts: dict[str, int] | None = None) -> DataFrame:
    """List a written version in the manifest, which makes it current; return its counts.

    ``counts`` (rows per table, when the caller already knows them) saves
    reading the written tables back.
    """
    version = base.rsplit("v=", 1)[1]
    if counts is None:
        counts = table_counts(spark, base, names).withColumn("version", F.lit(version))
    else:
        counts = spark.createDataFrame(
            [(n, int(counts[n])) for n in names], "table_name string, rows bigint"
        ).withColumn("version", F.lit(version))
    counts.write.mode("append").parquet(f"{target}/_manifest")
    return spark.read.parquet(f"{target}/_manifest").filter(F.col("version") == version).select(
        "table_name", F.col("rows").cast("bigint").alias("rows")
    )


def current_version(spark: SparkSession, target: str) -> str | None:
    """The newest published version under ``target`` (None before the first)."""
    manifest = read_if_present(spark, f"{target}/_manifest")
    return None if manifest is None else manifest.agg(F.max("version")).first()[0]


def read_current(spark: SparkSession, target: str, name: str) -> DataFrame:
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published version under {target}")
    return spark.read.parquet(f"{target}/v={version}/{name}")


def key_violations(df: DataFrame, keys) -> DataFrame:
    """Keys that are NULL or repeated, with their counts."""
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter((F.col("occurrences") > 1) | null_key)
    )


def require_unique_keys(df: DataFrame, keys, what: str) -> None:
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise CheckFailed(f"{what}: NULL or repeated keys {[tuple(r) for r in bad]}")


def require_unique_keys_all(tables: dict) -> None:
    """Check several single-column keys in one job: ``{name: (df, key_column)}``."""
    parts = [df.select(F.lit(name).alias("_t"), F.col(key).cast("string").alias("_k")) for name, (df, key) in tables.items()]
    bad = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("_t", "_k")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter((F.col("occurrences") > 1) | F.col("_k").isNull())
        .limit(5)
        .collect()
    )
    if bad:
        raise CheckFailed(f"NULL or repeated keys: {[tuple(r) for r in bad]}")
