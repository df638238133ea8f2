"""The whole refresh, from landed responses through JSON files to the six tables."""

import json
import shutil
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from deskdata.functions.json import write_json_arrays
from deskdata.operators.publish import CheckFailed, current_version, read_current
from deskdata.operators.shred import shred_all
from deskdata.operators.versions import first_arrival, first_of_few_repeats, latest_version
from deskdata.plans import cycle, export
from deskdata.plans.cycle_sql import REFRESH_CYCLE_SQL
from deskdata.sources.snapshots import array_gate, read_json_arrays
from landing import page, ticket, write_landing
from oracle import assert_matches


def _texts(files, entity):
    """Each run's text, its parts one after the other."""
    out = {}
    for run in (files / entity).glob("run_id=*"):
        parts = sorted(run.glob("part=*"), key=lambda p: int(p.name.split("=")[1]))
        out[run.name.split("=")[1]] = "".join(f.read_text() for p in parts for f in p.glob("*.txt"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_runs_match_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert_matches(cycle.refresh_cycle(spark, path), REFRESH_CYCLE_SQL, path)


def test_tables_equal_those_built_from_the_feed(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.01"
    expected = shred_all(latest_version(export.exported_tickets(spark, path)), latest_version(export.exported_users(spark, path)))
    for turn in range(2):  # a second load gives the same tables
        cycle.run_cycle(spark, path, str(tmp_path / f"files{turn}"), str(tmp_path / "tables"))
        for name, table in expected.items():
            found = read_current(spark, str(tmp_path / "tables"), name)
            assert found.count() == table.count() and found.exceptAll(table).isEmpty(), name
        assert read_current(spark, str(tmp_path / "tables"), "groups").count() == spark.read.parquet(f"{path}/ticket_groups.parquet").count()


def _landing(spark, folder):
    """Made-up runs: one of two pages with a repeat, one without records, one that failed."""
    moment = datetime(2024, 5, 1, 1, 2, 3, 456789, tzinfo=timezone.utc)
    late = moment.replace(microsecond=456790)
    pages = [page("a", 0), page("a", 1, end_of_stream=True), page("b", 0, end_of_stream=True), page("c", 0, status=500)]
    pages += [page("u", 0, entity="users", has_more=False), page("v", 0, entity="users", status=500)]
    tickets = [ticket("a", p, i, 20 - 10 * p - i, moment, subject='Line\none, "two"]\r ') for p in (0, 1) for i in range(5)]
    tickets += [ticket("a", 1, 9, 20, late, subject="newer"), ticket("c", 0, 0, 99, moment)]
    users = [{"run_id": "u", "page_no": 0, "pos": 0, "id": 1, "name": "[Zoé]", "role": "agent", "active": True, "created_at": moment, "updated_at": moment}]
    groups = [{"id": 2, "name": "Billing ", "is_default": False, "deleted": False, "created_at": moment, "updated_at": moment}]
    return write_landing(spark, str(folder), {
        "landed_pages": pages, "ticket_versions": tickets, "user_records": users, "ticket_groups": groups,
    })


def test_files_are_one_array_per_run_in_page_order(spark, tmp_path):
    root = _landing(spark, tmp_path / "landed")
    found = cycle.run_cycle(spark, root, str(tmp_path / "files"), str(tmp_path / "tables")).collect()
    assert {(r.entity, r.run_id): (r.outcome, r.documents, r.stored) for r in found} == {
        ("tickets", "a"): ("loaded", 11, 10), ("tickets", "b"): ("loaded", 0, 0), ("tickets", "c"): ("skipped", 0, 0),
        ("users", "u"): ("loaded", 1, 1), ("users", "v"): ("skipped", 0, 0), ("groups", None): ("loaded", 1, 1),
    }
    texts = _texts(tmp_path / "files", "tickets")
    assert set(texts) == {"a", "b"} and texts["b"] == "[]\n"
    documents = json.loads(texts["a"])
    assert [d["id"] for d in documents] == [20, 19, 18, 17, 16, 10, 9, 8, 7, 6, 20]
    assert documents[0]["updated_at"] == "2024-05-01T01:02:03.456789Z" and list(documents[0]) == sorted(documents[0])
    stored = read_current(spark, str(tmp_path / "tables"), "tickets").filter("id in (19, 20)").orderBy("id").collect()
    assert [r.subject for r in stored] == ['Line\none, "two"]\r ', "newer"]
    assert [r.updated_at.microsecond for r in stored] == [456789, 456790]
    report = spark.read.parquet(str(tmp_path / "files" / "report")).filter("entity = 'tickets'")
    columns = {r.run_id: sorted(r["columns"]) for r in report.collect()}
    assert columns == {"a": ["created_at", "id", "requester_id", "status", "subject", "updated_at", "url"], "b": [], "c": []}


@pytest.mark.parametrize("damage", [lambda t: t[:-20], lambda t: t.replace("[", "", 1), lambda t: t + "[]\n", lambda t: "", lambda t: t.replace('"id":9', '"id":,')])
def test_a_damaged_file_stops_the_load(spark, tmp_path, damage):
    root = _landing(spark, tmp_path / "landed")
    files, tables = tmp_path / "files", str(tmp_path / "tables")
    cycle.run_cycle(spark, root, str(files), tables)
    before = current_version(spark, tables)
    written = next((files / "tickets" / "run_id=a").rglob("*.txt"))
    text = damage(written.read_text())
    (tmp_path / "copy" / "tickets" / "run_id=a" / "part=0").mkdir(parents=True)
    (tmp_path / "copy" / "tickets" / "run_id=a" / "part=0" / "part-0.txt").write_text(text)
    for other in ("users", "groups", "report"):
        shutil.copytree(files / other, tmp_path / "copy" / other)
    with pytest.raises(CheckFailed):
        cycle.load_files(spark, str(tmp_path / "copy"), tables)
    assert current_version(spark, tables) == before


def test_large_files_are_read_by_many_tasks_in_order(spark, tmp_path):
    given = spark.range(20_000).select(F.lit("r").alias("run_id"), F.floor(F.col("id") / 100).alias("page_no"), F.col("id").alias("pos"), F.col("id").alias("n"))
    write_json_arrays(given, str(tmp_path / "out"), given.select("run_id"), pages_per_file=60)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "20000")
    try:
        records = read_json_arrays(spark, str(tmp_path / "out"))
        assert array_gate(records).collect() == [("r", True, 20_000)]
        placed = records.orderBy("place").select(F.get_json_object("doc", "$.n").cast("long").alias("n")).collect()
        assert [r.n for r in placed] == list(range(20_000))
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("most", [0, 100])
def test_repeats_are_dropped_whether_few_or_many(spark, most):
    rows = [("a", 1, 0), ("a", 1, 1), ("a", 2, 2), ("b", 1, 3), (None, None, 5), (None, None, 4), (None, 1, 6), ("b", None, 7)]
    given = spark.createDataFrame(rows, "run_id string, id long, pos long")
    found = first_of_few_repeats(given, ("run_id", "id"), ("pos",), most)
    assert sorted(r.pos for r in found.collect()) == [0, 2, 3, 4, 6, 7]
    assert found.exceptAll(first_arrival(given, ("run_id", "id"), ("pos",))).isEmpty()
