import pytest

from deskdata.plans import history
from deskdata.plans import history_sql as q
from oracle import assert_matches

CASES = [
    (history.ticket_version_history, q.TICKET_VERSION_HISTORY_SQL),
    (history.user_version_history, q.USER_VERSION_HISTORY_SQL),
    (history.status_durations, q.STATUS_DURATIONS_SQL),
    (history.historical_backlog, q.HISTORICAL_BACKLOG_SQL),
    (history.late_version_report, q.LATE_VERSION_REPORT_SQL),
    (history.feed_freshness, q.FEED_FRESHNESS_SQL),
    (history.agent_handle_time, q.AGENT_HANDLE_TIME_SQL),
    (history.backlog_by_group_history, q.BACKLOG_BY_GROUP_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)


def test_refined_percentiles_match_exact(spark):
    from deskdata.operators.stats import refined_percentiles

    # Made-up values: one hot group with many distinct values, a tiny group, a NULL group.
    rows = [("hot", i * 0.37 % 97.0) for i in range(3000)] + [("one", 5.0), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.p50, r.p90) for r in refined_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, 7.0).collect()}
    exp = {
        r.g: (r.p50, r.p90)
        for r in df.groupBy("g").agg(
            __import__("pyspark.sql.functions", fromlist=["x"]).percentile("v", 0.5).alias("p50"),
            __import__("pyspark.sql.functions", fromlist=["x"]).percentile("v", 0.9).alias("p90"),
        ).collect()
    }
    assert set(got) == set(exp)
    for k in exp:
        assert got[k] == pytest.approx(exp[k])
