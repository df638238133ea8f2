"""Edge cases on small landing folders built here. All rows are made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from deskdata.operators.publish import CheckFailed, read_current
from deskdata.plans import export, incremental, kpis, snapshots
from landing import page, ticket, write_landing

UTC = timezone.utc
T0 = datetime(2024, 3, 4, 9, 0, tzinfo=UTC)


def _root(tmp_path, name="landing"):
    return str(tmp_path / name)


def test_export_keeps_first_arrival_and_stops_at_terminal_page(spark, tmp_path):
    root = write_landing(
        spark,
        _root(tmp_path),
        {
            "landed_pages": [
                page("r1", 0, next_cursor="a", end_of_stream=False),
                page("r1", 1, request_cursor="a", end_of_stream=True),
                page("r1", 2, request_cursor="b", end_of_stream=False),  # stray page after the terminal one
                page("r2", 0, end_of_stream=False),
                page("r2", 1, status=500),  # failed run
            ],
            "ticket_versions": [
                ticket("r1", 0, 0, 1, T0, subject="first"),
                ticket("r1", 1, 0, 1, T0, subject="resent across the page boundary"),
                ticket("r1", 1, 1, 2, T0),
                ticket("r1", 2, 0, 3, T0),
                ticket("r2", 0, 0, 4, T0),
            ],
            "user_records": [],
        },
    )
    rows = {(r.run_id, r.id): (r.page_no, r.pos) for r in export.exported_tickets(spark, root).collect()}
    assert rows == {("r1", 1): (0, 0), ("r1", 2): (1, 1)}


def test_since_filter_keeps_the_bound(spark):
    df = spark.createDataFrame([(datetime(2019, 1, 1, tzinfo=UTC),), (datetime(2018, 12, 31, 23, 59, 59, tzinfo=UTC),)], "updated_at timestamp")
    assert export.since_filter(df, 1546300800).count() == 1


def test_page_chain_verdicts(spark, tmp_path):
    root = write_landing(
        spark,
        _root(tmp_path),
        {
            "landed_pages": [
                page("ok", 0, next_cursor="a", end_of_stream=False, record_count=2),
                page("ok", 1, status=429, retry_after=30),
                page("ok", 2, request_cursor="a", end_of_stream=True, record_count=1),
                page("fail", 0, entity="users", has_more=True, next_cursor="x"),
                page("fail", 1, entity="users", status=500, request_cursor="x"),
                page("gap", 0, next_cursor="a", end_of_stream=False),
                page("gap", 2, request_cursor="c", end_of_stream=True),
            ],
        },
    )
    got = {r.run_id: r for r in export.page_chain_audit(spark, root).collect()}
    assert (got["ok"].verdict, got["ok"].throttles, got["ok"].retry_seconds, got["ok"].records) == ("complete", 1, 30, 3)
    assert got["fail"].verdict == "failed"
    assert (got["gap"].verdict, got["gap"].cursor_breaks) == ("incomplete", 1)


def _snapshot_row(path, entity, content, landed=T0):
    return {"file_path": path, "entity": entity, "landed_at": landed, "size_bytes": len(content.encode()), "content": content}


TICKET_DOCS = (
    '[{"id": 1, "subject": "' + "s" * 300 + '", "description": "' + "d" * 300 + '", "priority": {"x": 1},'
    ' "tags": ["a", "a", null], "metric_set": null},'
    ' {"ID": 2, "status": null, "via": {"channel": "web"}, "tags": []},'
    ' {"id": "5", "requester_id": "abc", "group_id": 3000000000}]'
)


def test_snapshot_shred_types_widths_and_missing_keys(spark, tmp_path):
    root = write_landing(spark, _root(tmp_path), {"snapshot_files": [_snapshot_row("t.json", "tickets", TICKET_DOCS)]})
    rows = {r.pos: r for r in snapshots.snapshot_ticket_shred(spark, root).collect()}
    assert len(rows[0].subject) == 255 and len(rows[0].description) == 300
    assert rows[0].priority is None  # an object where a scalar belongs
    assert rows[1].id is None and rows[1].status is None  # ID is not id; JSON null
    assert rows[2].id == 5 and rows[2].requester_id is None and rows[2].group_id == 3000000000


def test_snapshot_load_tables_and_failures_leave_tables(spark, tmp_path):
    users = '[{"id": 10, "name": "A", "photo": null}, {"id": 11, "photo": {"content_url": "u"}}]'
    good = (
        '[{"id": 1, "tags": ["a", "a", null], "updated_at": "2024-01-01T00:00:00Z"},'
        ' {"id": 2, "tags": [], "via": {"channel": "web"}}, {"id": 3}]'
    )
    root = write_landing(
        spark,
        _root(tmp_path),
        {
            "snapshot_files": [
                _snapshot_row("t.json", "tickets", good),
                _snapshot_row("u.json", "users", users),
                _snapshot_row("trunc.json", "tickets", good[:-5]),
                _snapshot_row("zero.json", "tickets", ""),
                _snapshot_row("bare.json", "tickets", "1"),
                _snapshot_row("junk.json", "tickets", "[1] junk"),
                _snapshot_row("empty_t.json", "tickets", "[]"),
                _snapshot_row("empty_u.json", "users", "[]"),
                _snapshot_row("dup_u.json", "users", '[{"id": 10}, {"id": 10}]'),
            ]
        },
    )
    gate = {r.file_path: r.valid for r in snapshots.snapshot_validity_gate(spark, root).collect()}
    assert {p for p, v in gate.items() if not v} == {"trunc.json", "zero.json", "bare.json", "junk.json"}
    target = str(tmp_path / "wh")
    counts = {r.table_name: r.rows for r in snapshots.load_snapshots(spark, root, target, "t.json", "u.json").collect()}
    assert counts == {"tickets": 3, "ticket_metrics": 3, "tags": 3, "via": 3, "users": 2}
    metrics = read_current(spark, target, "ticket_metrics").collect()
    assert all(all(v is None for v in r) for r in metrics)  # no metric_set: one all-NULL row each
    via = {r.ticket_id: r.channel for r in read_current(spark, target, "via").collect()}
    assert via == {1: None, 2: "web", 3: None}
    for bad in ("trunc.json", "zero.json", "bare.json", "junk.json"):
        with pytest.raises(CheckFailed):
            snapshots.load_snapshots(spark, root, target, bad, "u.json")
    with pytest.raises(CheckFailed):
        snapshots.load_snapshots(spark, root, target, "t.json", "dup_u.json")
    assert read_current(spark, target, "tickets").count() == 3  # failures left the published tables
    empty = {r.table_name: r.rows for r in snapshots.load_snapshots(spark, root, target, "empty_t.json", "empty_u.json").collect()}
    assert set(empty.values()) == {0}


def test_upsert_replay_late_and_removed_tag(spark, tmp_path):
    late = T0 - timedelta(days=1)
    root = write_landing(
        spark,
        _root(tmp_path),
        {
            "landed_pages": [page(r, 0, end_of_stream=True) for r in ("r1", "r2", "r3")],
            "ticket_versions": [
                ticket("r1", 0, 0, 1, T0, tags=["a", "b"], status="open"),
                ticket("r2", 0, 0, 1, late, tags=["old"], status="new"),  # late older version
                ticket("r2", 0, 1, 2, T0, status="new"),
                ticket("r3", 0, 0, 1, T0 + timedelta(hours=1), tags=["a"], status="solved"),
                ticket("r3", 0, 1, 2, T0, status="hold"),  # replay with the same version
            ],
            "user_records": [],
        },
    )
    target = str(tmp_path / "store")
    incremental.apply_ticket_runs(spark, root, target)
    state = {r.id: (r.status, r.run_id) for r in incremental.stored_state(spark, target).collect()}
    assert state == {1: ("solved", "r3"), 2: ("new", "r2")}
    tags = sorted(r.tag for r in incremental.stored_table(spark, target, "tags").collect())
    assert tags == ["a"]


def test_sla_and_aging_boundaries(spark, tmp_path):
    as_of = datetime(2025, 1, 1, tzinfo=UTC)
    root = write_landing(
        spark,
        _root(tmp_path),
        {
            "sla_targets": [
                {"priority": "low", "reply_target_minutes": 60, "resolution_target_minutes": 600},
            ],
            "ticket_versions": [
                # reply equal to target: met
                ticket("r", 0, 0, 1, T0, status="solved", priority="Low ",
                       metric_set={"reply_time_in_minutes": {"calendar": 60}, "full_resolution_time_in_minutes": {"calendar": 61}}),
                # open, younger than its target: pending
                ticket("r", 0, 1, 2, as_of, status="open", created_at=as_of - timedelta(minutes=30), metric_set={}),
                # open, exactly seven days old
                ticket("r", 0, 2, 3, as_of, status="open", created_at=as_of - timedelta(days=7), metric_set={}, group_id=9),
            ],
            "user_records": [],
        },
    )
    sla = {r.ticket_id: (r.reply_outcome, r.resolution_outcome) for r in _outcomes(spark, root, as_of)}
    assert sla[1] == ("met", "met")
    assert sla[2] == ("pending", "pending")
    buckets = {r.bucket: r.tickets for r in kpis.backlog_aging(spark, root, as_of).collect()}
    assert buckets["7-30"] == 1 and buckets["0-1"] == 1
    rates = {r.group_id: r.rate for r in kpis.reopen_rate(spark, root).collect()}
    assert rates.get(9, "absent") in (None, "absent")


def _outcomes(spark, root, as_of):
    from deskdata.functions.time import as_of_literal
    from deskdata.operators.sla import sla_outcomes
    from deskdata.operators.tickets import kpi_base
    from deskdata.sources import landed

    base = kpi_base(landed.ticket_versions(spark, root))
    return sla_outcomes(base, landed.sla_targets(spark, root), as_of_literal(as_of)).collect()


def test_reopen_rate_null_when_nothing_resolved(spark, tmp_path):
    root = write_landing(
        spark,
        _root(tmp_path),
        {"ticket_versions": [ticket("r", 0, 0, 1, T0, status="open", group_id=5, metric_set={"reopens": 0})]},
    )
    got = {r.group_id: (r.ever_resolved, r.rate) for r in kpis.reopen_rate(spark, root).collect()}
    assert got == {5: (0, None)}
    assert kpis.ticket_volume(spark, root).agg(F.sum("created")).first()[0] == 1
