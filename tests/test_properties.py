"""Property and plan checks. All rows are made up for the tests."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deskdata.operators import shred
from deskdata.operators.upsert import upsert
from deskdata.operators.versions import first_arrival, latest_version
from deskdata.plans import dashboards, kpis
from deskdata.sources import landed

ROWS = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 3), st.text("ab", max_size=2)),
    min_size=1,
    max_size=40,
)
PROPS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, parts):
    data = [("r1", i // 7, i % 7, k, v, s) for i, (k, v, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "run_id string, page_no bigint, pos int, id long, updated_at long, payload string")
    return df.repartition(parts)


@PROPS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_first_arrival_equals_first_seen_loop(spark, rows, parts):
    seen, expected = set(), set()
    for i, (k, v, s) in enumerate(rows):
        if (k, v) not in seen:
            seen.add((k, v))
            expected.add((k, v, s, i))
    got = {
        (r.id, r.updated_at, r.payload, r.page_no * 7 + r.pos)
        for r in first_arrival(_frame(spark, rows, parts), order=("page_no", "pos")).collect()
    }
    assert got == expected


@PROPS
@given(rows=ROWS, more=ROWS)
def test_upsert_is_idempotent_and_keeps_the_newest(spark, rows, more):
    cols = ["run_id", "page_no", "pos", "id", "updated_at", "payload"]
    stored = latest_version(_frame(spark, rows, 2)).select(*cols)
    changes = latest_version(_frame(spark, more, 3)).select(*cols)
    once = upsert(stored, changes).drop("_action")
    twice = upsert(once, changes).drop("_action")
    assert sorted(once.collect()) == sorted(twice.collect())
    newest = {}
    for k, v, _ in rows + more:
        newest[k] = max(newest.get(k, v), v)
    assert {r.id: r.updated_at for r in once.collect()} == newest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shredding_adds_no_shuffle_or_python(spark, data_dir):
    docs = landed.ticket_versions(spark, f"{data_dir}/sf0.01")
    for df in (
        shred.shred_tickets(docs),
        shred.shred_ticket_metrics(docs),
        shred.shred_via(docs),
        shred.explode_tags(docs),
        shred.shred_users(landed.user_records(spark, f"{data_dir}/sf0.01")),
    ):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert not re.search(r"EvalPython|InPandas", plan)


def test_measures_stay_in_the_jvm_and_prune_the_scan(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    for job in (kpis.sla_compliance, kpis.backlog_trend, kpis.first_response_time, dashboards.operations_control):
        plan = _plan(job(spark, path))
        assert not re.search(r"EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)
    text = _plan(kpis.sla_compliance(spark, path))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", text)
    assert schemas and all("description" not in r and "subject" not in r for r in schemas)
    assert "WindowGroupLimit" in text  # top-1 per ticket is cut before the shuffle


def test_current_version_shuffles_once(spark, data_dir):
    plan = kpis.channel_mix(spark, f"{data_dir}/sf0.01")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning(ticket_id") == 1
