import pytest

from deskdata.plans import historical_star, history, insights, patterns, snapshots
from deskdata.plans.history_sql import HISTORICAL_STAR_MODEL_SQL, TICKET_JOURNEYS_SQL
from deskdata.plans.insights_sql import AGENT_SKILL_GAPS_SQL, KPI_RESTATEMENT_SQL, KPI_SLICES_SQL, SLA_CHANGE_DRIVERS_SQL
from deskdata.plans.patterns_sql import RECURRING_ISSUES_SQL
from deskdata.plans.snapshots_sql import SNAPSHOT_FEED_AUDIT_SQL
from oracle import assert_matches

CASES = [
    (insights.agent_skill_gaps, AGENT_SKILL_GAPS_SQL),
    (insights.kpi_slices, KPI_SLICES_SQL),
    (insights.kpi_restatement, KPI_RESTATEMENT_SQL),
    (insights.sla_change_drivers, SLA_CHANGE_DRIVERS_SQL),
    (history.ticket_journeys, TICKET_JOURNEYS_SQL),
    (historical_star.historical_star_model, HISTORICAL_STAR_MODEL_SQL),
    (patterns.recurring_issues, RECURRING_ISSUES_SQL),
    (snapshots.snapshot_feed_audit, SNAPSHOT_FEED_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_insight_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)


def test_slicer_keeps_matching_tickets(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    every = {(r.dimension, r.value): r.tickets for r in insights.kpi_slices(spark, path).collect()}
    for pair in [("priority", "high"), ("priority", None), ("tag", None), max((p for p in every if p[0] == "tag" and p[1]), key=every.get)]:
        sliced = {(r.dimension, r.value): r.tickets for r in insights.kpi_slices(spark, path, [pair]).collect()}
        assert sliced[pair] == every[pair]
        assert sum(n for (d, _), n in sliced.items() if d == "month") == every[pair]


def test_effects_of_a_dimension_sum_to_the_change(spark, data_dir):
    rows = insights.sla_change_drivers(spark, f"{data_dir}/sf0.01").groupBy("target", "month_start", "dimension").agg(
        {"change": "max", "rate_effect": "sum", "mix_effect": "sum"}
    )
    for r in rows.collect():
        assert abs(r["max(change)"] - r["sum(rate_effect)"] - r["sum(mix_effect)"]) < 1e-6
