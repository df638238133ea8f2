import math

import pytest
from pyspark.sql import functions as F

from deskdata.plans import approx, kpis
from deskdata.operators.tickets import kpi_base
from deskdata.sources import landed


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_requesters_within_five_percent(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    base = kpi_base(landed.ticket_versions(spark, path))
    exact = {
        r.m: r.n
        for r in base.groupBy(F.to_date(F.date_trunc("month", "created_at")).alias("m"))
        .agg(F.count_distinct("requester_id").alias("n"))
        .collect()
    }
    got = {r.month_start: r.requesters for r in approx.approx_distinct_requesters(spark, path).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reply_percentiles_rank_error(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    base = kpi_base(landed.ticket_versions(spark, path)).filter(F.col("reply_minutes").isNotNull())
    values = {}
    for r in base.select("priority", "reply_minutes").collect():
        values.setdefault(r.priority, []).append(float(r.reply_minutes))
    for r in approx.approx_reply_percentiles(spark, path).collect():
        vs = sorted(values[r.priority])
        n = len(vs)
        assert r.tickets == n
        for p, got in ((0.5, r.approx_median), (0.9, r.approx_p90)):
            target = math.ceil(p * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_top_tags_bounds(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    base = kpi_base(landed.ticket_versions(spark, path))
    n = base.count()
    exact = {r.tag: r.c for r in base.select(F.explode(kpis.distinct_tags()).alias("tag")).groupBy("tag").agg(F.count("*").alias("c")).collect()}
    got = {r.tag: r.approx_tickets for r in approx.approx_top_tags(spark, path).collect()}
    for tag, f in exact.items():
        if f >= 0.015 * n:
            assert tag in got
        if f < 0.005 * n:
            assert tag not in got
    for tag, a in got.items():
        assert abs(a - exact[tag]) <= 0.005 * n


def test_full_sample_equals_exact(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    exact = {r.priority: r.reply_rate for r in kpis.sla_compliance(spark, path).collect()}
    got = {r.priority: r.estimated_rate for r in approx.sampled_sla_estimate(spark, path, fraction=1.0).collect()}
    assert got.keys() == {k for k, v in exact.items() if v is not None}
    for k, v in got.items():
        assert v == pytest.approx(exact[k])


def test_sample_is_near_exact(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    exact = {r.priority: r.reply_rate for r in kpis.sla_compliance(spark, path).collect()}
    got = {r.priority: r.estimated_rate for r in approx.sampled_sla_estimate(spark, path, fraction=0.5).collect()}
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.1


def test_top_tags_counts_tickets_without_tags(spark, tmp_path):
    from datetime import datetime, timezone

    from landing import ticket, write_landing

    t0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Made-up tickets: 1 of 3 carries "a" (a third), two have no tag list at all.
    root = write_landing(
        spark,
        str(tmp_path / "l"),
        {"ticket_versions": [ticket("r", 0, 0, 1, t0, tags=["a"]), ticket("r", 0, 1, 2, t0), ticket("r", 0, 2, 3, t0)]},
    )
    assert {r.tag: r.approx_tickets for r in approx.approx_top_tags(spark, root, support=0.34).collect()} == {}
    assert {r.tag: r.approx_tickets for r in approx.approx_top_tags(spark, root, support=0.33).collect()} == {"a": 1}
