"""The filter audit against its reference SQL and against applying every filter order to every row."""

from itertools import permutations

from oracle import assert_matches
from pyspark.sql import functions as F

from deskdata.llm import filter_audit, queries
from deskdata.llm.filter_audit_sql import FILTER_ORDER_AUDIT_SQL


def test_matches_sql_over_documents(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        assert_matches(queries.filter_order_audit(spark, f"{data_dir}/{folder}"), FILTER_ORDER_AUDIT_SQL, f"{data_dir}/{folder}")


def test_every_order_equals_filtering_row_by_row(spark):
    rows = [(part, mask, 1, int(mask % 3 == 0)) for part in ("x", None) for mask in range(16) for _ in range(mask % 5)]
    given = spark.createDataFrame(rows, "part string, mask int, n int, kind int")
    found = filter_audit.audit_filters(given, "pqrs", ["kind"]).filter("part = ''").collect()
    steps = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.kind_lost) for r in found}
    assert len(found) == 24 * 4
    own = [r for r in rows if r[0] is None]
    removed_by = dict.fromkeys("pqrs", 0)
    for order in permutations("pqrs"):
        left = own
        for step, letter in enumerate(order, 1):
            bit = 1 << "pqrs".index(letter)
            gone = [r for r in left if r[1] & bit]
            left = [r for r in left if not r[1] & bit]
            failing = sum(1 for r in own if r[1] & bit)
            alone = sum(1 for r in own if r[1] == bit)
            assert steps["".join(order), step] == (len(left), len(gone), failing - len(gone), alone, sum(r[3] for r in gone))
            removed_by[letter] += len(gone)
    assert {r.filter_order[r.step - 1]: r.shapley for r in found} == removed_by


def test_failures_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(100))
    texts = [(1, None), (2, ""), (3, long), (4, long), (None, long), (5, long.upper()), (6, "$ " + long), (7, ("a b " * 60)), (7, "x")]
    documents = spark.createDataFrame([(i, t, "en", 0) for i, t in texts], "doc_id long, text string, lang string, mask int")
    labels = spark.createDataFrame([(3, 1), (3, 0), (4, 1), (None, 1)], "doc_id long, quality int")
    counts = filter_audit.document_failures(documents, F.col("lang"), labels, {"good": F.col("quality") == 1})
    found = {r["mask"]: (r["n"], r["good"]) for r in counts.groupBy("mask").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).collect() if r["n"]}
    # A: under 100 words, B: repeated words, C: capitals, D: signs, E: copies
    assert found == {0b00001: (2, 0), 0b10001: (1, 0), 0: (1, 1), 0b10000: (2, 1), 0b00100: (1, 0), 0b01000: (1, 0), 0b00010: (1, 0)}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    counts = filter_audit.document_failures(none, F.col("lang"), labels, {"good": F.col("quality") == 1})
    assert filter_audit.audit_filters(counts, "ABCDE", ["good"]).count() == 0
