"""Graph algorithms over ticket links, as iterated DataFrame joins.

Both algorithms run a few rounds of joins whose count grows with the
logarithm of chain length or component diameter, not with the data. Each
round's state is checkpointed to the shared checkpoint folder, which cuts
the lineage (so a lost executor recomputes one round, not all of them) and
keeps plans small.

* ``chase_roots``: every node has at most one parent; pointer doubling
  finds the root (a node without parent) and the depth. Nodes on a cycle,
  or leading into one, never reach a root; they get the smallest id on the
  cycle they end in and no depth.
* ``connected_components``: alternating star contraction over undirected
  edges; every node gets the smallest id of its component. Hub nodes (one
  problem ticket linked to a third of all incidents) only appear in
  aggregates and equi-joins on the node id, which AQE splits when skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def chase_roots(links: DataFrame) -> DataFrame:
    """Roots and depths for a forest given as ``(node, parent)`` rows (one parent per node).

    Returns ``node, root, depth``; ``depth`` is NULL for nodes that end in a
    cycle, whose ``root`` is the smallest id on that cycle.
    """
    parents = links.select("node", "parent")
    has_parent = parents.select(F.col("node").alias("_n")).distinct()
    # state: node, anc (ancestor 2^k steps up, or the root), dist, done (anc is a root)
    state = parents.select("node", F.col("parent").alias("anc"), F.lit(1).alias("dist"))
    state = state.join(has_parent, state["anc"] == has_parent["_n"], "left").select(
        "node", "anc", "dist", F.col("_n").isNull().alias("done")
    )
    state = _checkpoint(state)
    unresolved = state.filter(~F.col("done")).count()
    while unresolved:
        nxt = state.alias("s").join(
            state.select(
                F.col("node").alias("_a"), F.col("anc").alias("_aa"), F.col("dist").alias("_ad"), F.col("done").alias("_adone")
            ),
            F.col("s.anc") == F.col("_a"),
            "left",
        )
        step = ~F.col("s.done") & F.col("_a").isNotNull()
        state = _checkpoint(
            nxt.select(
                F.col("s.node").alias("node"),
                F.when(step, F.col("_aa")).otherwise(F.col("s.anc")).alias("anc"),
                F.when(step, F.col("s.dist") + F.col("_ad")).otherwise(F.col("s.dist")).alias("dist"),
                F.when(step, F.col("_adone")).otherwise(F.col("s.done")).alias("done"),
            )
        )
        now = state.filter(~F.col("done")).count()
        if now == unresolved:
            break
        unresolved = now
    resolved = state.filter("done").select("node", F.col("anc").alias("root"), F.col("dist").cast("int").alias("depth"))
    if unresolved == 0:
        return resolved
    cyc = _cycle_minimum(state.filter(~F.col("done")).select("node"), parents, unresolved)
    return resolved.unionByName(cyc)


def _cycle_minimum(nodes: DataFrame, parents: DataFrame, size: int) -> DataFrame:
    """For nodes that never reach a root: the smallest id on the cycle each ends in."""
    p = parents.join(nodes.select(F.col("node").alias("_k")), parents["node"] == F.col("_k"), "left_semi")
    # jump[k]: node, to = node after 2^k steps, low = smallest id among the 2^k nodes starting at node
    jump = _checkpoint(p.select("node", F.col("parent").alias("to"), F.least("node", "parent").alias("low")))
    rounds = max(1, size.bit_length() + 1)
    for _ in range(rounds):
        j2 = jump.select(F.col("node").alias("_n"), F.col("to").alias("_t"), F.col("low").alias("_l"))
        jump = _checkpoint(
            jump.join(j2, jump["to"] == j2["_n"], "left").select(
                "node", F.coalesce("_t", "to").alias("to"), F.least("low", F.coalesce("_l", "low")).alias("low")
            )
        )
    # after 2^rounds >= size steps every node sits on its cycle; the cycle's minimum is its window minimum
    on_cycle = jump.select(F.col("node").alias("_c"), F.col("low").alias("_low"))
    return jump.join(on_cycle, jump["to"] == on_cycle["_c"], "left").select(
        "node", F.col("_low").alias("root"), F.lit(None).cast("int").alias("depth")
    )


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link each node's neighbours on one side of it to the smallest id it knows."""
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    least = around.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_u"), F.least("_u", "m").alias("m"))
    linked = around.join(least, F.col("u") == F.col("_u"))
    if larger:
        out = linked.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select(F.col("_u").alias("u"), F.col("m").alias("v"))
        )
    return out.filter("u > v")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (smallest id in the component) for undirected ``(src, dst)`` edges.

    Alternates large-star and small-star steps until the edges no longer
    change; then every node points at the smallest id of its component. Each
    round hooks whole neighbourhoods together, so a path of n nodes takes
    about log(n) rounds. A node whose only edges lead to itself is its own
    component. Edges with a NULL end are ignored.
    """
    given = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).dropna()
    given = _checkpoint(given.distinct())
    state = given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u > v").distinct()
    seen = None
    while True:
        state = _checkpoint(_star(_star(state, larger=True), larger=False).distinct())
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    alone = given.filter("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    joined = state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
    return joined.unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
