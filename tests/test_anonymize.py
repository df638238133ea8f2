"""Released data names nobody, and still joins. Names, addresses and phones here are made up."""

import re

import pytest
from pyspark.sql import functions as F

from deskdata.functions.pseudonyms import require_plain_ids, stand_in
from deskdata.operators.publish import CheckFailed
from deskdata.operators.redact import without_strings
from deskdata.plans import anonymize


def _alone(text, string):
    return re.search(rf"(?<![^\W_]){re.escape(string)}(?![^\W_])", text, re.IGNORECASE)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_of_the_landed_feed(spark, data_dir, tmp_path, folder):
    root = str(tmp_path / "landed")
    users = spark.read.parquet(f"{data_dir}/{folder}/user_records.parquet")
    users.write.parquet(f"{root}/user_records.parquet")
    # every third description gets a sign-off, made up from a known user's details
    signs = users.groupBy((F.col("id") % 50).alias("k")).agg(F.min(F.struct("name", "email", "phone")).alias("u"))
    tickets = spark.read.parquet(f"{data_dir}/{folder}/ticket_versions.parquet").withColumn("k", F.col("id") % 150)
    sign = F.concat_ws("; ", "description", F.upper("u.name"), F.trim("u.email"), "u.phone", F.lit("me@home"))
    tickets = tickets.join(F.broadcast(signs), "k", "left").withColumn("description", F.when(F.col("u").isNull(), F.col("description")).otherwise(sign))
    tickets.drop("k", "u").write.parquet(f"{root}/ticket_versions.parquet")
    anonymize.release(spark, root, str(tmp_path / "out"), key="k")
    key = ["run_id", "page_no", "pos"]
    given = {tuple(r[c] for c in key): r for r in spark.read.parquet(f"{root}/ticket_versions.parquet").distinct().collect()}
    found = spark.read.parquet(str(tmp_path / "out" / "tickets")).collect()
    assert len(found) == spark.read.parquet(f"{root}/ticket_versions.parquet").count()
    users = spark.read.parquet(f"{root}/user_records.parquet").collect()
    known = {v.strip() for u in users for v in (u.name, u.email, u.phone) if v and v.strip()}
    anyone = re.compile("|".join(re.escape(k.lower()) for k in sorted(known, key=len, reverse=True)))
    pairs = {"ticket": set(), "person": set(), "organization": set()}
    changed = 0
    for row in found:
        was = given[tuple(row[c] for c in key)]
        assert all(row[c] == was[c] for c in ("created_at", "updated_at", "status", "priority"))
        for column, kind in anonymize.IDS.items():
            assert (row[column] is None) == (was[column] is None)
            pairs[kind].add((was[column], row[column]))
        for column in anonymize.TEXTS:
            text, before = row[column], was[column]
            if text is None or before is None:
                assert text == before
                continue
            assert not re.search(r"\S@\S", text)
            assert not [m for m in anyone.findall(text.lower()) if _alone(text, m)]
            if text != before:
                changed += 1
                assert re.search(r"\S@\S", before) or any(_alone(before, k) for k in known)
    assert changed
    for kind, found_pairs in pairs.items():
        some = {(a, b) for a, b in found_pairs if a is not None}
        assert len({a for a, _ in some}) == len({b for _, b in some}) == len(some), kind
        assert not {a for a, _ in some} & {b for _, b in some}
    people = {b for _, b in pairs["person"] if b is not None}
    released = {r.id: r for r in spark.read.parquet(str(tmp_path / "out" / "users")).collect()}
    assert len(released) == len({u.id for u in users}) and people & set(released)
    assert not known & {v for r in released.values() for v in (r.name, r.email, r.phone)}


def test_strings_that_touch_or_overlap(spark):
    known = ["Ann", " Ann Lee ", "Lee Park", "+1 555", "İpek", "redacted", "", None, "a.b@c.de"]
    texts = ["ANN+1 555", "Ann Lee Park, annex", "ANN.", "İPEK and ipek, Hannah", None, "", "Anné Ann1 _ann_", "Redacted", "to A.B@C.DE!"]
    given = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for block_chars in (1, 1_000_000):
        clean, mark = without_strings(given, ["t"], spark.createDataFrame([(k,) for k in known], "s string"), block_chars)
        found = [r.t for r in clean.orderBy("i").collect()]
        assert mark == "redactedx" and found[4] is None and found[5] == ""
        assert found[6] == f"Anné Ann1 _{mark}_" and found[7] == mark and found[8] == f"to {mark}!"
        assert found[2] == f"{mark}." and "annex" in found[1] and "Hannah" in found[3]
        for text in filter(None, found):
            assert not [k for k in known if k and k.strip() and _alone(text, k.strip())], text


def test_stand_ins_are_one_to_one_and_depend_on_kind_and_key(spark):
    ids = spark.range(0, 5000).select(F.col("id")).unionByName(spark.createDataFrame([((1 << 62) - 1,), (None,)], "id long"))
    row = ids.select(*[stand_in(F.col("id"), kind, key).alias(kind + key) for kind, key in (("a", "1"), ("a", "2"), ("b", "1"))])
    got = row.collect()
    for name in row.columns:
        values = [r[name] for r in got if r[name] is not None]
        assert len(set(values)) == 5001 and max(values) < 0
    assert sum(r.a1 == r.b1 for r in got if r.a1) == sum(r.a1 == r.a2 for r in got if r.a1) == 0
    with pytest.raises(CheckFailed):
        require_plain_ids(spark.createDataFrame([(-1,)], "id long"), ["id"])


def test_few_automata_are_at_work_at_once(spark):
    # Made-up names: each is a block of its own.
    known = spark.createDataFrame([(f"Name{k}",) for k in range(10)], "s string")
    clean, mark = without_strings(spark.createDataFrame([("Name0 met Name9, not Name10",)], "t string"), ["t"], known, block_chars=1)
    assert clean._jdf.queryExecution().executedPlan().toString().count("MapInArrow") <= 4
    assert clean.first().t == f"{mark} met {mark}, not Name10"
