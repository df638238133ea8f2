import pytest

from deskdata.plans import kpis
from deskdata.plans import kpis_sql as q
from oracle import assert_matches

CASES = [
    (kpis.ticket_volume, q.TICKET_VOLUME_SQL),
    (kpis.demand_heatmap, q.DEMAND_HEATMAP_SQL),
    (kpis.backlog_trend, q.BACKLOG_TREND_SQL),
    (kpis.backlog_aging, q.BACKLOG_AGING_SQL),
    (kpis.sla_compliance, q.SLA_COMPLIANCE_SQL),
    (kpis.sla_breaches, q.SLA_BREACHES_SQL),
    (kpis.sla_worst_breaches, q.SLA_WORST_BREACHES_SQL),
    (kpis.first_response_time, q.FIRST_RESPONSE_TIME_SQL),
    (kpis.resolution_time, q.RESOLUTION_TIME_SQL),
    (kpis.reopen_rate, q.REOPEN_RATE_SQL),
    (kpis.group_reassignment_rate, q.GROUP_REASSIGNMENT_RATE_SQL),
    (kpis.agent_productivity, q.AGENT_PRODUCTIVITY_SQL),
    (kpis.productivity_trend, q.PRODUCTIVITY_TREND_SQL),
    (kpis.agent_open_workload, q.AGENT_OPEN_WORKLOAD_SQL),
    (kpis.channel_mix, q.CHANNEL_MIX_SQL),
    (kpis.first_contact_resolution, q.FIRST_CONTACT_RESOLUTION_SQL),
    (kpis.kpi_drilldown_rollup, q.KPI_DRILLDOWN_ROLLUP_SQL),
    (kpis.kpi_drilldown_cube, q.KPI_DRILLDOWN_CUBE_SQL),
    (kpis.top_organizations, q.TOP_ORGANIZATIONS_SQL),
    (kpis.tag_trend, q.TAG_TREND_SQL),
    (kpis.tag_cooccurrence, q.TAG_COOCCURRENCE_SQL),
    (kpis.sla_compliance_by_group, q.SLA_COMPLIANCE_BY_GROUP_SQL),
    (kpis.first_reply_by_hour, q.FIRST_REPLY_BY_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_kpi_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)
