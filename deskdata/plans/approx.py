"""Approximate and sampled measures for dashboards at scale.

* distinct requesters per month: HyperLogLog++ (``approx_count_distinct``)
  with 1% relative standard deviation, merged map-side;
* reply-time percentiles: ``percentile_approx`` (a mergeable quantile
  summary) with rank error below 1/10,000 of the group;
* frequent tags: tag counts are a map-side combined aggregate, which is
  exact and needs one pass, so it meets any error bound a sketch would;
* sampled SLA compliance: a Bernoulli sample of tickets chosen by a hash of
  the ticket id, applied to the version feed *before* the current-version
  shuffle, so sampling shrinks the shuffle as well as the aggregate. A
  ticket's versions are all in or all out, so its current version is exact.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskdata.functions.time import as_of_literal, period_start
from deskdata.operators.sla import rate, sla_outcomes
from deskdata.operators.tickets import kpi_base
from deskdata.plans.kpis import distinct_tags
from deskdata.sources import landed

HASH_RANGE = 1 << 31


def _base(spark: SparkSession, root: str) -> DataFrame:
    return kpi_base(landed.ticket_versions(spark, root))


def approx_distinct_requesters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct requesters per UTC month of ticket creation."""
    return _base(spark, root).groupBy(period_start(F.col("created_at"), "month").alias("month_start")).agg(
        F.approx_count_distinct("requester_id", rsd).cast("double").alias("requesters")
    )


def approx_reply_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per priority: reply values counted exactly, approximate median and p90."""
    values = _base(spark, root).filter(F.col("reply_minutes").isNotNull())
    q = F.percentile_approx(F.col("reply_minutes").cast("double"), [0.5, 0.9], accuracy)
    return values.groupBy("priority").agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q")).select(
        "priority", "tickets", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90")
    )


def approx_top_tags(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Tags carried by at least ``support`` of tickets, with their ticket counts, in one pass.

    Each ticket contributes one NULL marker row besides its distinct tags, so
    the same aggregate counts tickets (the NULL group) and tags together.
    """
    marked = _base(spark, root).select(
        F.explode(
            F.concat(F.array(F.lit(None).cast("string")), F.coalesce(distinct_tags(), F.array().cast("array<string>")))
        ).alias("tag")
    )
    counts = marked.groupBy("tag").agg(F.count(F.lit(1)).alias("approx_tickets"))
    n = F.max(F.when(F.col("tag").isNull(), F.col("approx_tickets"))).over(Window.partitionBy())
    return (
        counts.withColumn("_n", n)
        .filter(F.col("tag").isNotNull() & (F.col("approx_tickets") >= F.lit(support) * F.col("_n")))
        .select("tag", "approx_tickets")
    )


def sample_tickets(versions: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Versions of a Bernoulli sample of ticket ids (each id independently, by hash)."""
    bucket = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(HASH_RANGE))
    return versions.filter(bucket < F.lit(int(fraction * HASH_RANGE)))


def sampled_sla_estimate(
    spark: SparkSession,
    root: str,
    fraction: float = 0.1,
    as_of: datetime | str | None = None,
    seed: int = 42,
) -> DataFrame:
    """Reply SLA compliance per priority estimated from a random sample of tickets."""
    base = kpi_base(sample_tickets(landed.ticket_versions(spark, root), fraction, seed))
    out = sla_outcomes(base, landed.sla_targets(spark, root), as_of_literal(as_of))
    agg = out.groupBy("priority").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count_if(F.col("reply_outcome") == "met").alias("_met"),
        F.count_if(F.col("reply_outcome") == "breached").alias("_breached"),
    )
    return agg.filter(F.col("_met") + F.col("_breached") > 0).select(
        "priority", "sampled", rate(F.col("_met"), F.col("_breached")).alias("estimated_rate")
    )
