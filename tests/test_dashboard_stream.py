"""Dashboards from the stream of records equal those computed from all records."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskdata.operators.buckets import logged
from deskdata.plans import dashboards_sql as q
from deskdata.streaming import dashboards
from deskdata.streaming.streaming_sql import DASHBOARD_REFRESH_SQL
from oracle import assert_matches

SQL = {"executive_overview": q.EXECUTIVE_OVERVIEW_SQL, "operations_control": q.OPERATIONS_CONTROL_SQL, "agent_performance": q.AGENT_PERFORMANCE_SQL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_one_batch_equals_the_whole(spark, data_dir, tmp_path, folder):
    path = f"{data_dir}/{folder}"
    assert_matches(dashboards.dashboard_refresh_stream(spark, path, work=str(tmp_path)), DASHBOARD_REFRESH_SQL, path)
    for name, sql in SQL.items():
        assert_matches(dashboards.published(spark, f"{tmp_path}/store", name), sql, path)


def test_batches_in_any_order_and_a_restart_give_the_same(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.01"
    root, work = tmp_path / "landed", str(tmp_path / "work")
    for name in ("sla_targets", "user_records"):
        root.mkdir(exist_ok=True)
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), str(root / f"{name}.parquet"))
    feed = pq.read_table(f"{source}/ticket_versions.parquet")
    (root / "ticket_versions.parquet").mkdir()
    few = feed.slice(0, 5)  # repeats five records in the end
    size = -(-feed.num_rows // 4)
    parts = [feed.slice(i * size, size) for i in (2, 0, 3, 1)] + [few]
    for i, part in enumerate(parts):
        target = root / "ticket_versions.parquet" / f"part-{i}.parquet"
        pq.write_table(part, str(target))
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
        if i in (1, 4):  # the second call goes on from the checkpoint
            dashboards.dashboard_refresh_stream(spark, str(root), max_files_per_trigger=1, work=work)
    for name, sql in SQL.items():
        assert_matches(dashboards.published(spark, f"{work}/store", name), sql, source)
    log = logged(spark, f"{work}/store").groupBy("turn").agg(F.count_if(F.col("bucket") >= 0).alias("n")).orderBy("turn").collect()
    assert len(log) == 5 and log[-1].n <= 5  # few tickets rewrite few buckets

    users, policy = spark.read.parquet(f"{source}/user_records.parquet"), spark.read.parquet(f"{source}/sla_targets.parquet")
    before = logged(spark, f"{work}/store").count()
    dashboards.apply_batch(spark.read.parquet(f"{source}/ticket_versions.parquet"), 0, f"{work}/store", users, policy, F.lit("2025-01-01").cast("timestamp"))
    assert logged(spark, f"{work}/store").count() == before  # a repeated batch is skipped
