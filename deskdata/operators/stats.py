"""Exact distribution statistics that stay bounded under skew.

``exact_summary`` computes count, mean and linearly interpolated percentiles
(position ``p * (n - 1)``) per group. Values are first counted per
``(group, value)`` with a map-side partial aggregate, so the shuffle carries
one row per distinct value instead of one per ticket, and the percentile
buffer of a group holds its distinct values with their frequencies. Minute
durations have few distinct values, so a hot group costs no more than a
small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_summary(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: dict[str, float],
    count_name: str = "n",
    mean_name: str = "mean",
) -> DataFrame:
    """Count, mean and named percentiles of non-NULL ``value_col`` per group."""
    hist = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_f"))
    )
    aggs = [
        F.sum("_f").cast("bigint").alias(count_name),
        (F.sum(F.col("_v").cast("double") * F.col("_f")) / F.sum("_f")).alias(mean_name),
    ]
    for name, p in percentiles.items():
        aggs.append(F.percentile(F.col("_v").cast("double"), F.lit(p), F.col("_f")).alias(name))
    return hist.groupBy(*group_cols).agg(*aggs)


def refined_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: dict[str, float],
    bucket_width: float = 1.0,
) -> DataFrame:
    """Exact interpolated percentiles for values with many distinct values per group.

    Values are counted per ``(group, value)``; those counts are summed per
    coarse bucket ``floor(value / bucket_width)``; a running sum over each
    group's buckets (bounded by the value range, not the row count) locates
    the bucket holding each needed rank; only that bucket's distinct values
    are then ranked. No group's values are ever gathered in one buffer.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    hist = df.filter(v.isNotNull()).groupBy(*g, v.alias("_v")).agg(F.count(F.lit(1)).alias("_f"))
    hist = hist.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)))
    coarse = hist.groupBy(*g, "_b").agg(F.sum("_f").alias("_c"))
    wg = Window.partitionBy(*g).orderBy("_b")
    coarse = (
        coarse.withColumn("_hi", F.sum("_c").over(wg.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_lo", F.col("_hi") - F.col("_c"))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*g)))
    )
    wanted = []
    for name, p in percentiles.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        for side, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(F.struct(F.lit(name).alias("name"), F.lit(side).alias("side"), r.cast("bigint").alias("rank"), pos.alias("pos")))
    targets = coarse.select(
        *[F.col(k).alias(f"_t{i}") for i, k in enumerate(g)],
        F.col("_b").alias("_tb"),
        "_lo",
        "_hi",
        F.explode(F.array(*wanted)).alias("t"),
    ).filter((F.col("t.rank") >= F.col("_lo")) & (F.col("t.rank") < F.col("_hi")))
    tkeys = [f"_t{i}" for i in range(len(g))] + ["_tb"]
    hkeys = [*g, "_b"]

    def on(left, right):
        return [left[a].eqNullSafe(right[b]) for a, b in zip(hkeys, tkeys)]

    needed = targets.select(*tkeys).distinct()
    local = hist.join(needed, on(hist, needed), "left_semi")
    wb = Window.partitionBy(*hkeys).orderBy("_v")
    ranked = local.withColumn("_end", F.sum("_f").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.withColumn("_start", F.col("_end") - F.col("_f"))
    picked = (
        ranked.join(targets, on(ranked, targets), "inner")
        .filter(
            (F.col("t.rank") - F.col("_lo") >= F.col("_start")) & (F.col("t.rank") - F.col("_lo") < F.col("_end"))
        )
        .select(
            *g,
            F.col("t.name").alias("name"),
            F.col("t.side").alias("side"),
            F.col("t.pos").alias("pos"),
            F.col("_v").alias("value"),
        )
    )
    folded = picked.groupBy(*g, "name").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("hi"),
        F.max("pos").alias("pos"),
    )
    value = F.col("lo") + (F.col("pos") - F.floor(F.col("pos"))) * (F.col("hi") - F.col("lo"))
    return folded.groupBy(*g).agg(*[F.max(F.when(F.col("name") == n, value)).alias(n) for n in percentiles])
