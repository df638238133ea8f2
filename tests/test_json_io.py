import json

from pyspark.sql import functions as F

from deskdata.functions.json import flatten_nested, with_sorted_keys, write_json_snapshot
from deskdata.operators.shred import shred_groups
from deskdata.operators.versions import concat_batches
from deskdata.plans import export
from deskdata.schemas import TICKET_FIELDS_DDL
from deskdata.sources.snapshots import json_array_scan


def test_snapshot_round_trip_keeps_records_sorted_keys_and_nulls(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.01"
    target = str(tmp_path / "export")
    export.run_export(spark, path, target)
    written = json_array_scan(spark, f"{target}/tickets", TICKET_FIELDS_DDL + ", run_id string")
    expected = export.exported_tickets(spark, path)
    assert written.count() == expected.count()
    key = ["run_id", "id", "updated_at"]
    diff = written.select(*key, "subject", "tags").exceptAll(expected.select(*key, "subject", "tags"))
    assert diff.count() == 0
    files = [p for p in (tmp_path / "export" / "tickets").rglob("*.txt")]
    assert files
    for f in files:
        docs = json.loads(f.read_text())  # every file is one JSON array, perhaps an empty one
        assert isinstance(docs, list)
        if not docs:
            continue
        keys = list(docs[0].keys())
        assert keys == sorted(keys) and "external_id" in keys  # NULLs are written, keys sorted


def test_json_array_file_reads_one_row_per_element(spark, tmp_path):
    # Made-up documents.
    docs = [{"id": 1, "name": "Billing", "extra": {"x": 1}}, {"id": 2, "name": "billing "}]
    p = tmp_path / "groups.json"
    p.write_text(json.dumps(docs, indent=2, sort_keys=True))
    got = shred_groups(json_array_scan(spark, str(p), "id bigint, name string")).collect()
    assert [(r.id, r.name) for r in got] == [(1, "Billing"), (2, "billing ")]


def test_flatten_nested_and_concat_batches(spark):
    a = spark.createDataFrame([(1, (2, (3,)))], "id int, via struct<channel: int, source: struct<rel: int>>")
    b = spark.createDataFrame([(4,)], "id int")
    flat = flatten_nested(a)
    assert flat.columns == ["id", "via.channel", "via.source.rel"]
    both = concat_batches(a, b).orderBy("id").collect()
    assert both[1].via is None and len(both) == 2
    assert with_sorted_keys(a.select(F.struct("via.source", "via.channel").alias("z"), "id")).columns == ["id", "z"]


def test_json_lines_writer_round_trip(spark, tmp_path):
    # Made-up records with a NULL field and a nested struct.
    df = spark.createDataFrame([(1, None, (2, "x")), (2, "b", None)], "id long, b string, s struct<z: int, a: string>")
    out = str(tmp_path / "lines")
    write_json_snapshot(with_sorted_keys(df), out)
    back = json_array_scan(spark, out, "b string, id long, s struct<a: string, z: int>", lines=True)
    assert sorted((r.id, r.b, r.s.a if r.s else None) for r in back.collect()) == [(1, None, "x"), (2, "b", None)]
    first = json.loads(next(p for p in (tmp_path / "lines").glob("*.json") if p.stat().st_size).read_text().splitlines()[0])
    assert list(first) == sorted(first) and "b" in first
