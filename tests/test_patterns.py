import pytest
from pyspark.sql import functions as F

from deskdata.operators.graph import chase_roots, connected_components
from deskdata.operators.ordered import with_previous
from deskdata.plans import patterns
from deskdata.plans import patterns_sql as q
from oracle import assert_matches

CASES = [
    (patterns.repeat_contacts, q.REPEAT_CONTACTS_SQL),
    (patterns.duplicate_ticket_candidates, q.DUPLICATE_TICKET_CANDIDATES_SQL),
    (patterns.followup_chains, q.FOLLOWUP_CHAINS_SQL),
    (patterns.incident_problem_clusters, q.INCIDENT_PROBLEM_CLUSTERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_patterns_match_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    assert_matches(job(spark, path), sql, path)


def test_with_previous_equals_plain_lag(spark):
    from pyspark.sql import Window

    # Made-up rows: a hot key spread over many buckets, a small key, a NULL key.
    rows = [("hot", i, i // 7) for i in range(500)] + [("cold", 3, 0), ("cold", 9, 5), (None, 1, 0), (None, 2, 9)]
    df = spark.createDataFrame(rows, "k string, t int, b int")
    got = {(r.k, r.t): r.prev_t for r in with_previous(df, ["k"], ["t"], F.col("b"), ["t"]).collect()}
    w = Window.partitionBy("k").orderBy("t")
    exp = {(r.k, r.t): r.p for r in df.select("k", "t", F.lag("t").over(w).alias("p")).collect()}
    assert got == exp


def test_chase_roots_with_chain_cycle_and_tail(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    # Made-up links: chain 4->3->2->1, cycle 10->11->12->10, tail 20->10.
    links = [(4, 3), (3, 2), (2, 1), (10, 11), (11, 12), (12, 10), (20, 10)]
    df = spark.createDataFrame(links, "node long, parent long")
    got = {r.node: (r.root, r.depth) for r in chase_roots(df).collect()}
    assert got == {4: (1, 3), 3: (1, 2), 2: (1, 1), 10: (10, None), 11: (10, None), 12: (10, None), 20: (10, None)}


def test_connected_components_hub(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    # Made-up edges: a hub with many spokes, a long path, and a pair.
    edges = [(1000, i) for i in range(1, 200)] + [(i, i + 1) for i in range(300, 340)] + [(900, 901)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[i] == 1 for i in range(1, 200)) and got[1000] == 1
    assert all(got[i] == 300 for i in range(300, 341))
    assert got[900] == 900 and got[901] == 900
