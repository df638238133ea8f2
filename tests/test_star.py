import pytest

from deskdata.plans import star
from deskdata.plans import star_sql as q
from oracle import assert_matches

CASES = [
    (star.fact_ticket, q.FACT_TICKET_SQL),
    (star.dim_user, q.DIM_USER_SQL),
    (star.dim_date, q.DIM_DATE_SQL),
    (star.dim_channel, q.DIM_CHANNEL_SQL),
    (star.dim_group, q.DIM_GROUP_SQL),
    (star.tag_bridge, q.TAG_BRIDGE_SQL),
    (star.build_star_model, q.BUILD_STAR_MODEL_SQL),
    (star.attach_metric_sets, q.ATTACH_METRIC_SETS_SQL),
    (star.referential_orphans, q.REFERENTIAL_ORPHANS_SQL),
    (star.user_login_recency, q.USER_LOGIN_RECENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_star_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)
