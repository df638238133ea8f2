import pytest

from deskdata.plans import export
from deskdata.plans import export_sql as q
from oracle import assert_matches

CASES = [
    (export.page_chain_audit, q.PAGE_CHAIN_AUDIT_SQL),
    (export.fetch_ticket_export, q.FETCH_TICKET_EXPORT_SQL),
    (export.fetch_user_export, q.FETCH_USER_EXPORT_SQL),
    (export.user_key_collisions, q.USER_KEY_COLLISIONS_SQL),
    (export.ticket_key_collisions, q.TICKET_KEY_COLLISIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_export_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)
