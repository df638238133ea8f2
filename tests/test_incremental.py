from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from deskdata.operators.buckets import logged
from deskdata.operators.upsert import upsert
from deskdata.plans import incremental
from deskdata.plans import incremental_sql as q
from landing import page, ticket, write_landing
from oracle import assert_matches

CASES = [
    (incremental.incremental_upsert_tickets, q.INCREMENTAL_UPSERT_TICKETS_SQL),
    (incremental.incremental_upsert_users, q.INCREMENTAL_UPSERT_USERS_SQL),
    (incremental.audit_log, q.AUDIT_LOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_incremental_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)


def test_upsert_ignores_replays_and_older_versions(spark):
    # Made-up rows: id 1 gets an older and an equal version, id 2 a newer one, id 3 is new.
    stored = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "id long, updated_at long, v string")
    changes = spark.createDataFrame([(1, 5, "old"), (1, 10, "same"), (2, 11, "new"), (3, 1, "x")], "id long, updated_at long, v string")
    got = {(r.id, r.v, r._action) for r in upsert(stored, changes).collect()}
    assert got == {(1, "a", "kept"), (2, "new", "replaced"), (3, "x", "inserted")}


def test_restart_skips_applied_runs(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.01"
    target = str(tmp_path / "store")
    incremental.apply_ticket_runs(spark, path, target)
    first = incremental.stored_state(spark, target).count()
    audit_rows = incremental.audit(spark, target).count()
    incremental.apply_ticket_runs(spark, path, target)
    assert incremental.audit(spark, target).count() == audit_rows
    assert incremental.stored_state(spark, target).count() == first
    removed = incremental.stored_table(spark, target, "tags").filter(F.col("ticket_id").isNull()).count()
    assert removed == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_catch_up_equals_run_by_run(spark, data_dir, folder, tmp_path):
    path = f"{data_dir}/{folder}"
    target = str(tmp_path / "catch-up")
    incremental.catch_up_ticket_runs(spark, path, target)
    state = incremental.stored_state(spark, target).select("id", "updated_at", "status", "run_id", "page_no", "pos")
    assert_matches(state, q.INCREMENTAL_UPSERT_TICKETS_SQL, path)
    audit = incremental.audit(spark, target).select("run_id", "table_name", "outcome", "rows_after")
    assert_matches(audit, q.AUDIT_LOG_SQL, path)
    incremental.catch_up_ticket_runs(spark, path, target)  # nothing pending: no new rows
    assert incremental.audit(spark, target).count() == audit.count()


def test_catch_up_continues_after_run_by_run(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.01"
    target = str(tmp_path / "mixed")
    incremental.apply_ticket_runs(spark, path, target)
    audit_before = incremental.audit(spark, target).count()
    incremental.catch_up_ticket_runs(spark, path, target)
    assert incremental.audit(spark, target).count() == audit_before


def _stored(spark, target):
    names = [*incremental.TICKET_TABLES]
    return {n: sorted(map(repr, incremental.stored_table(spark, target, n).collect())) for n in names}


def test_a_small_run_rewrites_few_buckets(spark, tmp_path):
    moment = datetime(2024, 5, 1, tzinfo=timezone.utc)
    runs = {"a": [*range(300)], "b": [5, 6, 1000], "c": []}
    pages = [page(run, 0, end_of_stream=True) for run in runs]
    rows = [ticket(run, 0, i, n, moment + timedelta(days=ord(run)), tags=["x"] * (2 if run == "a" else 1)) for run, ids in runs.items() for i, n in enumerate(ids)]
    root = write_landing(spark, str(tmp_path / "landed"), {"landed_pages": pages, "ticket_versions": rows})
    target = str(tmp_path / "store")
    incremental.apply_ticket_runs(spark, root, target, buckets=64)
    written = {r.batch: r.n for r in logged(spark, target).groupBy("batch").agg(F.count_if(F.col("bucket") >= 0).alias("n")).collect()}
    assert written["a"] > 50 and written["b"] <= 3 and written["c"] == 0
    after = {(r.run_id, r.table_name): (r.inserted, r.replaced, r.rows_after) for r in incremental.audit(spark, target).collect()}
    assert after["b", "tickets"] == (1, 2, 301) and after["b", "tags"] == (1, 2, 599) and after["c", "via"] == (0, 0, 301)
    assert {n: len(rows) for n, rows in _stored(spark, target).items()} == {"tickets": 301, "ticket_metrics": 301, "via": 301, "tags": 599}


def test_a_run_that_broke_off_is_applied_whole_with_its_figures(spark, data_dir, tmp_path, monkeypatch):
    path = f"{data_dir}/sf0.01"
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    incremental.apply_ticket_runs(spark, path, whole)
    log, calls = incremental.log_batches, []

    def fail_once(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("lost")
        log(*args)

    monkeypatch.setattr(incremental, "log_batches", fail_once)
    with pytest.raises(RuntimeError, match="lost"):
        incremental.apply_ticket_runs(spark, path, broken)
    assert logged(spark, broken).select("batch").distinct().count() == 2
    incremental.apply_ticket_runs(spark, path, broken)
    assert _stored(spark, broken) == _stored(spark, whole)
    assert sorted(incremental.audit(spark, broken).collect()) == sorted(incremental.audit(spark, whole).collect())


def test_many_runs_take_no_more_jobs_than_few(spark, tmp_path):
    moment = datetime(2024, 5, 1, tzinfo=timezone.utc)

    def jobs(count):
        runs = [f"r{k:02}" for k in range(count)]
        pages = [page(run, 0, end_of_stream=True) for run in runs]
        rows = [ticket(run, 0, i, k + i, moment + timedelta(days=k)) for k, run in enumerate(runs) for i in range(2)]
        root = write_landing(spark, str(tmp_path / f"landed{count}"), {"landed_pages": pages, "ticket_versions": rows})
        spark.sparkContext.setJobGroup(f"runs{count}", "")
        outcome = {(r.run_id, r.table_name): r.rows_after for r in incremental.audit_log(spark, root).collect()}
        assert outcome == {(run, name): k + 2 for k, run in enumerate(runs) for name in incremental.TICKET_TABLES if name != "tags"} | {
            (run, "tags"): outcome[run, "tags"] for run in runs
        }
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"runs{count}"))

    assert jobs(30) <= jobs(3) + 5


def test_tables_are_written_from_the_stored_records_without_shuffles(spark, tmp_path):
    moment = datetime(2024, 5, 1, tzinfo=timezone.utc)
    rows = [{**ticket("a", 0, i, i, moment), "record": i, "bucket": i % 2, "v": f"x-{i % 3}"} for i in range(9)]
    changes = spark.createDataFrame(rows, f"{incremental.STATES['tickets']}, {incremental.PLACE}")
    spark.sparkContext.setJobGroup("tables", "")
    incremental._write_versions(changes, str(tmp_path), "tickets", "x")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("tables")) <= 3 + len(incremental.TICKET_TABLES)
    for name in ("state", "tickets", "ticket_metrics", "via"):
        assert sorted(r.record for r in spark.read.parquet(f"{tmp_path}/{name}").collect()) == list(range(9)), name
