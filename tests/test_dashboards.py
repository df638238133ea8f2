import pytest

from deskdata.plans import dashboards
from deskdata.plans import dashboards_sql as q
from oracle import assert_matches

CASES = [
    (dashboards.executive_overview, q.EXECUTIVE_OVERVIEW_SQL),
    (dashboards.operations_control, q.OPERATIONS_CONTROL_SQL),
    (dashboards.agent_performance, q.AGENT_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)
