"""Expected rows, written by hand, for JSON documents and slices at the edge. All rows are made up for the tests."""

from datetime import datetime, timedelta, timezone

from deskdata.plans import kpis, snapshots, star
from landing import ticket, write_landing

T0 = datetime(2024, 3, 4, 9, 0, tzinfo=timezone.utc)


def _files(spark, tmp_path, **contents):
    rows = [
        {"file_path": name, "entity": name.split("_")[0], "landed_at": T0 + timedelta(hours=k), "size_bytes": len(text), "content": text}
        for k, (name, text) in enumerate(contents.items())
    ]
    return write_landing(spark, str(tmp_path / "landing"), {"snapshot_files": rows})


def test_repeated_keys_and_string_elements(spark, tmp_path):
    root = _files(
        spark, tmp_path,
        tickets_a='[{"id": 1, "status": "new", "status": "open", "x": {"y": 1, "y": 2}}, "{\\"id\\": 7}", 5, null]',
        users_a='{"id": 3, "name": "first", "name": "last"}',
    )
    tickets = {r.pos: (r.id, r.status) for r in snapshots.snapshot_ticket_shred(spark, root).collect()}
    assert tickets == {0: (1, "open"), 1: (None, None), 2: (None, None), 3: (None, None)}
    assert [(r.id, r.name) for r in snapshots.snapshot_user_shred(spark, root).collect()] == [(3, "last")]
    profile = {(r.file_path, r.column_path): r.documents for r in snapshots.column_profile(spark, root).collect()}
    assert profile == {(f, p): 1 for f, p in [("tickets_a", "id"), ("tickets_a", "status"), ("tickets_a", "x.y"), ("users_a", "id"), ("users_a", "name")]}


def test_profile_of_deeply_nested_documents(spark, tmp_path):
    levels = 200
    root = _files(spark, tmp_path, tickets_deep="[" + '{"a": ' * levels + "1" + "}" * levels + "]")
    found = snapshots.column_profile(spark, root).collect()
    assert [(r.column_path, r.documents) for r in found] == [(".".join("a" * levels), 1)]


def test_default_load_takes_the_newest_loadable_files(spark, tmp_path):
    root = _files(
        spark, tmp_path,
        tickets_a='[{"id": 1}]', tickets_b='[{"id": 1}, {"id": 2}]', tickets_no_id='[{"ID": 1}]', tickets_cut='[{"id": 1}', tickets_none="[]",
        users_a='[{"id": 1}, {"id": 2}, {"id": 3}]', users_twice='[{"id": 1}, {"id": 1}]',
    )
    rows = {r.table_name: r.rows for r in snapshots.load_snapshot_files(spark, root).collect()}
    assert rows == {"tickets": 2, "ticket_metrics": 2, "tags": 0, "via": 2, "users": 3}


def test_every_reference_kind_has_a_row(spark, tmp_path):
    tickets = [ticket("r", 0, k, k, T0, requester_id=9, group_id=None) for k in (1, 2)]
    root = write_landing(spark, str(tmp_path / "landing"), {"ticket_versions": tickets, "user_records": [], "ticket_groups": []})
    rows = {r.reference: (r.checked, r.orphans, r.orphan_ids) for r in star.referential_orphans(spark, root).collect()}
    assert set(rows) == {"requester", "submitter", "assignee", "group", "problem", "follow_up"}
    assert rows["requester"] == (2, 2, 1) and rows["group"] == (0, 0, 0)


def test_slice_without_tickets_has_a_grand_total(spark, tmp_path):
    root = write_landing(spark, str(tmp_path / "landing"), {"ticket_versions": [ticket("r", 0, 0, 1, T0, tags=["a"])]})
    for job in (kpis.kpi_drilldown_rollup, kpis.kpi_drilldown_cube):
        assert [tuple(r) for r in job(spark, root, tag="nobody has this").collect()] == [(3, None, None, 0, 0, None)]
        assert {r.level: r.tickets for r in job(spark, root, tag="a").collect()}[3] == 1
