"""Exact top-k inner products by a three-phase uniform threshold.

A score is the sum of partial scores over slices of the components, so each
slice of each block of vectors is a local score list.

1. Every list names its best entries for a query. Their exact scores are
   gathered, and the k-th best of them is a safe cutoff: no lower score can be
   among the top k.
2. The cutoffs go out with the queries. A score that reaches the cutoff has a
   partial score that reaches an even share of it in one list at least, so
   each list collects the entries that do. Partial scores are shifted to be
   positive first, by the most that a slice can take away.
3. The remaining partial scores of the collected entries are resolved exactly,
   and what reaches the cutoff competes for the top k.

Queries and vectors meet in blocks of bounded size, so no task holds all of
either, and no pair leaves its task unless it reaches a cutoff.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskdata.operators.reuse import materialize

_PAIRS = "query_id long, vec_id long, score long"


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    values = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _partials(queries: np.ndarray, vectors: np.ndarray, slices: int) -> list[np.ndarray]:
    """One matrix of partial scores per slice; exact, since floats hold integers below 2**53."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest >= 2**53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    return [q @ v.T for q, v in zip(np.array_split(queries, slices, 1), np.array_split(vectors, slices, 1), strict=True)]


def _compare(table: pa.Table, k: int, slices: int) -> pa.Table:
    """Entries of one block of vectors for one block of queries: phase 1 without cutoffs, phases 2 and 3 with them."""
    asks = table["asks"].to_numpy()
    width = max(max(pc.list_value_length(table["vector"]).to_pylist()), 1)
    asked, given = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
    if not asked.num_rows or not given.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    given = given.sort_by("vec_id")
    query_ids, vec_ids = asked["vec_id"].to_numpy(), given["vec_id"].to_numpy()
    queries, vectors = _matrix(asked["vector"], width), _matrix(given["vector"], width)
    parts = _partials(queries, vectors, slices)
    own = query_ids[:, None] == vec_ids[None, :]
    if asked["cutoff"].null_count == asked.num_rows:
        chosen = np.zeros(own.shape, bool)
        best = min(k + 1, len(vec_ids))  # one may be the query itself
        for part in parts:
            np.put_along_axis(chosen, np.argpartition(-part, best - 1, 1)[:, :best], True, 1)
        cutoffs = np.full(len(query_ids), -np.inf)
    else:
        cutoffs = asked["cutoff"].fill_null(np.iinfo(np.int64).min).to_numpy().astype(np.float64)
        shifts = [-np.minimum(part.min(1), 0) for part in parts]
        share = (cutoffs + sum(shifts)) / slices
        chosen = np.zeros(own.shape, bool)
        for part, shift in zip(parts, shifts, strict=True):
            chosen |= part + shift[:, None] >= (share - 1e-9 * np.abs(share))[:, None]
    query, vector = np.nonzero(chosen & ~own)
    scores = sum(part[query, vector] for part in parts)
    reach = scores >= cutoffs[query]
    query, vector, scores = query[reach], vector[reach], scores[reach].astype(np.int64)
    order = np.lexsort((vector, -scores, query))
    query, vector, scores = query[order], vector[order], scores[order]
    first = np.searchsorted(query, np.arange(len(query_ids)))
    top = np.arange(len(query)) - first[query] < k
    return pa.table({"query_id": query_ids[query[top]], "vec_id": vec_ids[vector[top]], "score": scores[top]})


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(
    vectors: DataFrame, asks: Column, k: int = 5, slices: int = 4, block: int = 4_096, query_block: int = 1_024
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query with the other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; ``asks``
    marks the queries. Ties go to the smaller ``vec_id``. Rows with a null id,
    vector or component take no part. A row that repeats another counts once.
    Different vectors under one id are candidates each, never for their own id,
    which asks with the smallest of them. A missing component counts as 0.
    """
    rows = vectors.filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = materialize(rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).distinct())
    queries = rows.filter(asks).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_blocks, n_queries = -(-rows.count() // block) or 1, -(-queries.count() // query_block) or 1

    def met(cutoffs: DataFrame | None) -> DataFrame:
        """Every block of queries beside every block of vectors."""
        asking = queries.withColumn("cutoff", F.lit(None).cast("long"))
        if cutoffs is not None:
            asking = queries.join(cutoffs, "vec_id", "left")
        asking = asking.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("b"),
            F.lit(True).alias("asks"), "vec_id", "vector", "cutoff",
        )
        held = rows.select(
            F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("q"), F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("b"),
            F.lit(False).alias("asks"), "vec_id", "vector", F.lit(None).cast("long").alias("cutoff"),
        )
        return asking.unionByName(held).groupBy("q", "b").applyInArrow(lambda t: _compare(t, k, slices), _PAIRS)

    kth = _best(met(None), k).groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
    cutoffs = materialize(kth.filter(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "cutoff"))
    return _best(met(cutoffs), k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(factor * x). Vectors with a missing or non-finite one are left out."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor))
    return embeddings.filter(finite).select("vec_id", scaled.alias("vector"))
