"""Dashboard datasets: the tables behind the executive, operations and agent views.

Each is composed from the KPI building blocks over one base of current
tickets, so a dashboard costs one pass over tickets plus joins of small
per-period, per-channel or per-agent aggregates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskdata.functions.time import MICROS_PER_DAY, as_of_literal, micros_between, period_start
from deskdata.operators.reuse import materialize
from deskdata.operators.sla import rate, sla_outcomes
from deskdata.operators.tickets import kpi_base
from deskdata.plans.kpis import (
    AGING_EDGES,
    backlog_trend_of,
    productivity_trend_of,
    reopen_counts,
    stored_users,
    ticket_volume_of,
)
from deskdata.sources import landed


def executive_overview(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per UTC month: created, resolved, SLA rates of the month's tickets, backlog at month end."""
    a = as_of_literal(as_of)
    base = materialize(kpi_base(landed.ticket_versions(spark, root)).drop("tags", "subject"))
    trend = backlog_trend_of(base, a, "month").withColumnRenamed("period_start", "month_start")
    volume = ticket_volume_of(base, "month").select(F.col("period_start").alias("month_start"), "created", "resolved")
    outcomes = sla_outcomes(base, landed.sla_targets(spark, root), a)
    rates = outcomes.groupBy(period_start(F.col("created_at"), "month").alias("month_start")).agg(
        rate(F.count_if(F.col("reply_outcome") == "met"), F.count_if(F.col("reply_outcome") == "breached")).alias("reply_rate"),
        rate(
            F.count_if(F.col("resolution_outcome") == "met"), F.count_if(F.col("resolution_outcome") == "breached")
        ).alias("resolution_rate"),
    )
    return (
        trend.join(volume, "month_start", "left")
        .join(rates, "month_start", "left")
        .select(
            "month_start",
            F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
            F.coalesce("resolved", F.lit(0)).cast("bigint").alias("resolved"),
            "reply_rate",
            "resolution_rate",
            "open_at_end",
        )
    )


def operations_control(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per channel: volume share, reply and resolution means, SLA breaches, open tickets per age bucket."""
    a = as_of_literal(as_of)
    base = kpi_base(landed.ticket_versions(spark, root))
    outcomes = sla_outcomes(base, landed.sla_targets(spark, root), a)
    age_days = F.floor(micros_between(F.col("created_at"), a) / F.lit(MICROS_PER_DAY))
    edges = (0, *AGING_EDGES)
    buckets = []
    for i, lo in enumerate(edges):
        hi = edges[i + 1] if i + 1 < len(edges) else None
        cond = ~F.col("is_resolved")
        if i > 0:
            cond = cond & (age_days >= lo)
        if hi is not None:
            cond = cond & (age_days < hi)
        buckets.append(F.count_if(cond).alias(f"open_{lo}_{hi}" if hi is not None else f"open_{lo}_plus"))
    agg = outcomes.groupBy("channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("reply_minutes").alias("mean_reply_minutes"),
        F.avg(F.when(F.col("is_resolved"), F.col("full_resolution_minutes"))).alias("mean_resolution_minutes"),
        (F.count_if(F.col("reply_outcome") == "breached") + F.count_if(F.col("resolution_outcome") == "breached"))
        .cast("bigint")
        .alias("breaches"),
        *buckets,
    )
    share = F.try_divide(F.col("tickets").cast("double"), F.sum("tickets").over(Window.partitionBy()).cast("double"))
    return agg.select(
        "channel",
        "tickets",
        share.alias("share"),
        "mean_reply_minutes",
        "mean_resolution_minutes",
        "breaches",
        *[b for b in agg.columns if b.startswith("open_")],
    )


def agent_performance(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per agent: handled, resolved, mean reply, reopen rate, and this week's resolved and trailing mean."""
    a = as_of_literal(as_of)
    base = materialize(
        kpi_base(landed.ticket_versions(spark, root)).filter(F.col("assignee_id").isNotNull()).drop("tags", "subject")
    )
    agg = base.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("handled"),
        F.count_if("is_resolved").alias("resolved"),
        F.avg("reply_minutes").alias("mean_reply_minutes"),
    )
    reopens = reopen_counts(base, ["assignee_id"]).select(
        "assignee_id",
        F.try_divide(F.col("reopened").cast("double"), F.col("ever_resolved").cast("double")).alias("reopen_rate"),
    )
    week = (
        productivity_trend_of(base, a)
        .filter(F.col("week_start") == period_start(a, "week"))
        .select("assignee_id", F.col("resolved").alias("week_resolved"), "trailing_mean")
    )
    names = stored_users(spark, root).select(F.col("id").alias("assignee_id"), "name")
    return (
        agg.join(names, "assignee_id", "left")
        .join(reopens, "assignee_id", "left")
        .join(week, "assignee_id", "left")
        .select(
            "assignee_id",
            "name",
            "handled",
            "resolved",
            "mean_reply_minutes",
            "reopen_rate",
            F.coalesce("week_resolved", F.lit(0)).cast("bigint").alias("week_resolved"),
            "trailing_mean",
        )
    )
