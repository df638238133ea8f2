import pytest

from deskdata.plans import warehouse
from deskdata.plans import warehouse_sql as q
from oracle import assert_matches

CASES = [
    (warehouse.tickets_table, q.TICKETS_TABLE_SQL),
    (warehouse.ticket_metrics_table, q.TICKET_METRICS_TABLE_SQL),
    (warehouse.tags_table, q.TAGS_TABLE_SQL),
    (warehouse.via_table, q.VIA_TABLE_SQL),
    (warehouse.users_table, q.USERS_TABLE_SQL),
    (warehouse.full_refresh_from_feed, q.FULL_REFRESH_FROM_FEED_SQL),
    (warehouse.reconcile_counts, q.RECONCILE_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_warehouse_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)
