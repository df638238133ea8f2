"""Stored tables after failures: nothing is lost, nothing unreadable is taken for empty."""

import os

import pytest
from pyspark.sql import functions as F

from deskdata.operators.graph import connected_components
from deskdata.operators.publish import current_version, read_if_present, write_once


def test_a_failed_write_is_done_again(spark, tmp_path):
    path = str(tmp_path / "batch=1")
    broken = spark.range(4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("lost"))).otherwise(F.lit("x")).alias("v"))
    with pytest.raises(Exception, match="lost"):
        write_once(broken, path)
    assert os.path.isdir(path)
    for _ in range(2):
        write_once(spark.range(4), path)
    assert spark.read.parquet(path).count() == 4


def test_an_unreadable_manifest_is_an_error(spark, tmp_path):
    assert current_version(spark, str(tmp_path)) is None
    (tmp_path / "_manifest").mkdir()
    assert read_if_present(spark, str(tmp_path / "_manifest")) is None
    (tmp_path / "_manifest" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="part-0"):
        current_version(spark, str(tmp_path))


def test_a_long_path_is_one_component(spark):
    path = [1, *range(80, 1, -1)]
    edges = spark.createDataFrame(list(zip(path[:-1], path[1:], strict=True)), "src long, dst long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(n, 1) for n in path}
