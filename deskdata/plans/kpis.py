"""Ticket KPIs: volume, backlog, aging, SLA, response and resolution times,
reopens, agent productivity, channel mix and drilldowns.

Every measure starts from ``kpi_base``: the current version of each ticket,
deleted tickets left out. Measures are grouped aggregates with map-side
partial aggregation; series are built by aggregating first and then joining
a spine of periods, so the work on ticket rows is one pass and only
per-period or per-agent aggregates reach windows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskdata.functions.time import (
    MICROS_PER_DAY,
    as_of_literal,
    micros_between,
    period_start,
    step_interval,
)
from deskdata.operators.sla import rate, sla_outcomes
from deskdata.operators.stats import exact_summary
from deskdata.operators.tickets import kpi_base
from deskdata.operators.versions import latest_version
from deskdata.sources import landed

AGING_EDGES = (1, 3, 7, 30)


def _base(spark: SparkSession, root: str) -> DataFrame:
    return kpi_base(landed.ticket_versions(spark, root))


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


# --------------------------------------------------------------------------- volume


def ticket_volume_of(base: DataFrame, grain: str = "day") -> DataFrame:
    """Created, resolved and created-but-open tickets per period (one pass over tickets)."""
    events = base.select(
        F.explode(
            F.array(
                F.struct(
                    period_start(F.col("created_at"), grain).alias("p"),
                    F.lit(1).alias("c"),
                    F.lit(0).alias("r"),
                    F.when(~F.col("is_resolved"), 1).otherwise(0).alias("o"),
                ),
                F.struct(
                    period_start(F.col("resolved_at"), grain).alias("p"),
                    F.lit(0).alias("c"),
                    F.lit(1).alias("r"),
                    F.lit(0).alias("o"),
                ),
            )
        ).alias("e")
    ).filter(F.col("e.p").isNotNull())
    return events.groupBy(F.col("e.p").alias("period_start")).agg(
        F.sum("e.c").cast("bigint").alias("created"),
        F.sum("e.r").cast("bigint").alias("resolved"),
        F.sum("e.o").cast("bigint").alias("created_open"),
    )


def ticket_volume(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Tickets created, resolved and created-but-still-open per day, week or month."""
    return ticket_volume_of(_base(spark, root), grain)


def demand_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Tickets created per ISO weekday (1 = Monday) and UTC hour, all 168 cells."""
    base = _base(spark, root)
    counts = base.groupBy(
        (F.weekday("created_at") + 1).alias("day_of_week"), F.hour("created_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("tickets"))
    grid = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return (
        F.broadcast(grid)
        .join(counts, ["day_of_week", "hour"], "left")
        .select("day_of_week", "hour", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"))
    )


# --------------------------------------------------------------------------- backlog


def backlog_trend_of(base: DataFrame, as_of, grain: str = "day") -> DataFrame:
    """Open tickets at every period end through the period holding ``as_of``.

    A ticket adds +1 at creation and -1 once resolved (at the later of its
    creation and resolution). Events before ``as_of`` are summed per period,
    joined to a gap-free spine of periods and accumulated in order, so ticket
    rows are aggregated once and only per-period sums reach the window.
    """
    events = base.select(
        F.explode(
            F.array(
                F.struct(F.col("created_at").alias("t"), F.lit(1).alias("d")),
                F.struct(
                    F.when(F.col("resolved_at").isNotNull(), F.greatest("created_at", "resolved_at")).alias("t"),
                    F.lit(-1).alias("d"),
                ),
            )
        ).alias("e")
    ).select("e.t", "e.d").filter(F.col("t").isNotNull())
    deltas = events.groupBy(period_start(F.col("t"), grain).alias("period_start")).agg(
        F.sum(F.when(F.col("t") < as_of, F.col("d"))).cast("bigint").alias("delta"),
        F.min(F.when(F.col("d") == 1, F.col("t"))).alias("first_created"),
    )
    first = deltas.agg(F.min("first_created").alias("first"))
    spine = first.filter(F.col("first").isNotNull()).select(
        F.explode(
            F.when(
                period_start(F.col("first"), grain) <= period_start(as_of, grain),
                F.sequence(
                    period_start(F.col("first"), grain), period_start(as_of, grain), step_interval(grain)
                ),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("period_start")
    )
    running = Window.orderBy("period_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spine.join(deltas.select("period_start", "delta"), "period_start", "left")
        .select(
            "period_start",
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("open_at_end"),
        )
    )


def backlog_trend(spark: SparkSession, root: str, as_of: datetime | str | None = None, grain: str = "day") -> DataFrame:
    """Open tickets at the end of every period, gap-free, up to the reporting moment."""
    return backlog_trend_of(_base(spark, root), as_of_literal(as_of), grain)


def aging_bucket_counts(base: DataFrame, as_of, group_cols=()) -> DataFrame:
    """Open tickets per age bucket as columns ``open_0_1`` ... ``open_30_plus``."""
    age_days = F.floor(micros_between(F.col("created_at"), as_of) / F.lit(MICROS_PER_DAY))
    edges = (0, *AGING_EDGES)
    aggs = []
    for i, lo in enumerate(edges):
        hi = edges[i + 1] if i + 1 < len(edges) else None
        cond = ~F.col("is_resolved")
        if i > 0:
            cond = cond & (age_days >= lo)
        if hi is not None:
            cond = cond & (age_days < hi)
        name = f"open_{lo}_{hi}" if hi is not None else f"open_{lo}_plus"
        aggs.append(F.count_if(cond).alias(name))
    return base.groupBy(*group_cols).agg(*aggs)


def backlog_aging(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Open tickets at the reporting moment per age bucket (days, lower edge inclusive)."""
    counts = aging_bucket_counts(_base(spark, root), as_of_literal(as_of))
    edges = (0, *AGING_EDGES)
    labels = [f"{lo}-{edges[i + 1]}" if i + 1 < len(edges) else f"{lo}+" for i, lo in enumerate(edges)]
    cols = [c for c in counts.columns]
    stack = ", ".join(f"'{lab}', {lo}, `{c}`" for lab, lo, c in zip(labels, edges, cols))
    return counts.select(
        F.expr(f"stack({len(cols)}, {stack}) as (bucket, lower_days, tickets)")
    ).select("bucket", F.col("lower_days").cast("int"), F.col("tickets").cast("bigint"))


# --------------------------------------------------------------------------- SLA


def sla_compliance_of(outcomes: DataFrame, group_cols=("priority",)) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("tickets")]
    for target in ("reply", "resolution"):
        o = F.col(f"{target}_outcome")
        for name in ("met", "breached", "pending", "unmeasured"):
            aggs.append(F.count_if(o == name).alias(f"{target}_{name}"))
    out = outcomes.groupBy(*group_cols).agg(*aggs)
    return out.select(
        *group_cols,
        "tickets",
        "reply_met",
        "reply_breached",
        "reply_pending",
        "reply_unmeasured",
        rate(F.col("reply_met"), F.col("reply_breached")).alias("reply_rate"),
        "resolution_met",
        "resolution_breached",
        "resolution_pending",
        "resolution_unmeasured",
        rate(F.col("resolution_met"), F.col("resolution_breached")).alias("resolution_rate"),
    )


def sla_compliance(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Reply and resolution SLA outcomes per normalised priority, with compliance rates."""
    outcomes = sla_outcomes(_base(spark, root), landed.sla_targets(spark, root), as_of_literal(as_of))
    return sla_compliance_of(outcomes)


def sla_breaches_of(outcomes: DataFrame) -> DataFrame:
    """One row per breached target with minutes over it."""
    rows = outcomes.select(
        "ticket_id",
        "priority",
        F.explode(
            F.array(
                F.struct(
                    F.lit("reply").alias("target"),
                    F.col("reply_outcome").alias("outcome"),
                    F.col("reply_target").alias("target_minutes"),
                    F.col("reply_actual").alias("actual_minutes"),
                ),
                F.struct(
                    F.lit("resolution").alias("target"),
                    F.col("resolution_outcome").alias("outcome"),
                    F.col("resolution_target").alias("target_minutes"),
                    F.col("resolution_actual").alias("actual_minutes"),
                ),
            )
        ).alias("b"),
    )
    return rows.filter(F.col("b.outcome") == "breached").select(
        "ticket_id",
        F.col("b.target").alias("target"),
        "priority",
        F.col("b.target_minutes").cast("int").alias("target_minutes"),
        F.col("b.actual_minutes").cast("bigint").alias("actual_minutes"),
        (F.col("b.actual_minutes") - F.col("b.target_minutes")).cast("bigint").alias("minutes_over"),
    )


def sla_breaches(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Every breached SLA target per ticket with the minutes it ran over."""
    outcomes = sla_outcomes(_base(spark, root), landed.sla_targets(spark, root), as_of_literal(as_of))
    return sla_breaches_of(outcomes)


def sla_worst_breaches(
    spark: SparkSession, root: str, as_of: datetime | str | None = None, top: int = 100
) -> DataFrame:
    """The ``top`` worst breaches by minutes over target (ties by ticket, then target)."""
    order = [F.col("minutes_over").desc(), F.col("ticket_id").asc(), F.col("target").asc()]
    worst = sla_breaches(spark, root, as_of).orderBy(*order).limit(top)
    return worst.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ticket_id",
        "target",
        "minutes_over",
    )


# --------------------------------------------------------------------------- durations


def first_response_time(spark: SparkSession, root: str, clock: str = "calendar") -> DataFrame:
    """Count, mean, median and p90 of first reply minutes per priority."""
    col = "reply_minutes" if clock == "calendar" else "reply_minutes_business"
    s = exact_summary(
        _base(spark, root),
        ["priority"],
        col,
        {"median_minutes": 0.5, "p90_minutes": 0.9},
        count_name="tickets",
        mean_name="mean_minutes",
    )
    return s.select("priority", "tickets", "mean_minutes", "median_minutes", "p90_minutes")


def resolution_time(spark: SparkSession, root: str, clock: str = "calendar") -> DataFrame:
    """Count, mean, median and p90 of first and full resolution minutes of resolved tickets."""
    suffix = "" if clock == "calendar" else "_business"
    resolved = _base(spark, root).filter("is_resolved")
    long = resolved.select(
        "priority",
        F.explode(
            F.array(
                F.struct(F.lit("full").alias("m"), F.col(f"full_resolution_minutes{suffix}").alias("v")),
                F.struct(F.lit("first").alias("m"), F.col(f"first_resolution_minutes{suffix}").alias("v")),
            )
        ).alias("x"),
    ).select("priority", F.col("x.m").alias("measure"), F.col("x.v").alias("value"))
    s = exact_summary(long, ["priority", "measure"], "value", {"median": 0.5, "p90": 0.9})
    folded = []
    for m in ("full", "first"):
        pick = F.col("measure") == m
        folded += [
            F.coalesce(F.max(F.when(pick, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{m}_tickets"),
            F.max(F.when(pick, F.col("mean"))).alias(f"{m}_mean"),
            F.max(F.when(pick, F.col("median"))).alias(f"{m}_median"),
            F.max(F.when(pick, F.col("p90"))).alias(f"{m}_p90"),
        ]
    return s.groupBy("priority").agg(*folded)


# --------------------------------------------------------------------------- reopens, groups


def reopen_counts(base: DataFrame, group_cols) -> DataFrame:
    counted = base.filter(F.col("reopens").isNotNull())
    return counted.groupBy(*group_cols).agg(
        F.count_if(F.col("is_resolved") | (F.col("reopens") > 0)).alias("ever_resolved"),
        F.count_if(F.col("reopens") > 0).alias("reopened"),
    )


def reopen_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of ever-resolved tickets that were reopened, per group."""
    c = reopen_counts(_base(spark, root), ["group_id"])
    return c.select("group_id", "ever_resolved", "reopened", _ratio(F.col("reopened"), F.col("ever_resolved")).alias("rate"))


def group_reassignment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of measured tickets that passed through more than one group, per current group."""
    measured = _base(spark, root).filter(F.col("group_stations").isNotNull())
    agg = measured.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("measured"), F.count_if(F.col("group_stations") > 1).alias("reassigned")
    )
    return agg.select("group_id", "measured", "reassigned", _ratio(F.col("reassigned"), F.col("measured")).alias("rate"))


# --------------------------------------------------------------------------- agents


def stored_users(spark: SparkSession, root: str) -> DataFrame:
    """Newest record per user id, earliest arrival on ties."""
    return latest_version(landed.user_records(spark, root))


def agent_productivity_of(base: DataFrame, users: DataFrame) -> DataFrame:
    agents = (
        base.filter(F.col("assignee_id").isNotNull())
        .groupBy("assignee_id")
        .agg(F.count(F.lit(1)).alias("assigned"), F.count_if("is_resolved").alias("resolved"))
    )
    names = users.select(F.col("id").alias("assignee_id"), "name")
    ranked = Window.orderBy(F.col("resolved").desc())
    return agents.join(names, "assignee_id", "left").select(
        "assignee_id",
        "name",
        "assigned",
        "resolved",
        _ratio(F.col("resolved"), F.col("assigned")).alias("ratio"),
        F.dense_rank().over(ranked).cast("int").alias("rank"),
    )


def agent_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: tickets assigned now, resolved, their ratio and a dense rank by resolved."""
    return agent_productivity_of(_base(spark, root), stored_users(spark, root))


def productivity_trend_of(base: DataFrame, as_of, window: int = 4) -> DataFrame:
    """Per agent and week: resolved, change on the previous week, trailing mean; zero-filled."""
    resolved = base.filter(F.col("assignee_id").isNotNull() & F.col("resolved_at").isNotNull())
    weekly = resolved.groupBy("assignee_id", period_start(F.col("resolved_at"), "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    last_week = period_start(as_of, "week")
    spine = (
        weekly.groupBy("assignee_id")
        .agg(F.min("week_start").alias("first_week"))
        .select(
            "assignee_id",
            F.explode(
                F.when(
                    F.col("first_week") <= last_week,
                    F.sequence(F.col("first_week"), last_week, F.expr("INTERVAL 7 DAYS")),
                ).otherwise(F.array().cast("array<date>"))
            ).alias("week_start"),
        )
    )
    w = Window.partitionBy("assignee_id").orderBy("week_start")
    series = spine.join(weekly, ["assignee_id", "week_start"], "left").withColumn(
        "resolved", F.coalesce("n", F.lit(0)).cast("bigint")
    )
    return series.select(
        "assignee_id",
        "week_start",
        "resolved",
        (F.col("resolved") - F.lag("resolved").over(w)).cast("bigint").alias("change"),
        F.avg("resolved").over(w.rowsBetween(1 - window, 0)).alias("trailing_mean"),
    )


def productivity_trend(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per agent and Monday week: resolved tickets, weekly change, 4-week trailing mean."""
    return productivity_trend_of(_base(spark, root), as_of_literal(as_of))


def agent_open_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per assignee (NULL = unassigned): open tickets by status and the oldest creation time."""
    open_ = _base(spark, root).filter(~F.col("is_resolved"))
    return open_.groupBy("assignee_id").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("new", "open", "pending", "hold")],
        F.min("created_at").alias("oldest_created_at"),
    )


# --------------------------------------------------------------------------- channels, drilldowns


def channel_mix_of(base: DataFrame) -> DataFrame:
    agg = base.groupBy("channel").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("reply_minutes").alias("mean_reply_minutes"),
        F.avg(F.when(F.col("is_resolved"), F.col("full_resolution_minutes"))).alias("mean_resolution_minutes"),
    )
    total = F.sum("tickets").over(Window.partitionBy())
    return agg.select(
        "channel",
        "tickets",
        _ratio(F.col("tickets"), total).alias("share"),
        "mean_reply_minutes",
        "mean_resolution_minutes",
    )


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival channel: tickets, share of all, mean reply and resolution minutes."""
    return channel_mix_of(_base(spark, root))


def first_contact_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: resolved tickets settled with at most one reply and never reopened."""
    eligible = _base(spark, root).filter(
        F.col("is_resolved") & F.col("replies").isNotNull() & F.col("reopens").isNotNull()
    )
    agg = eligible.groupBy("channel").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if((F.col("replies") <= 1) & (F.col("reopens") == 0)).alias("first_contact"),
    )
    return agg.select("channel", "eligible", "first_contact", _ratio(F.col("first_contact"), F.col("eligible")).alias("rate"))


def _sliced(base: DataFrame, tag: str | None) -> DataFrame:
    return base if tag is None else base.filter(F.array_contains("tags", tag))


def _with_grand_total(drilldown: DataFrame) -> DataFrame:
    """Add the grand total (level 3) that grouping sets leave out when a slice has no tickets."""
    *keys, tickets, resolved, mean = drilldown.columns
    none = drilldown.sparkSession.createDataFrame([(3, None, None, 0, 0, None)], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in drilldown.schema))
    return drilldown.unionByName(none).groupBy(*keys).agg(*[F.max(c).alias(c) for c in (tickets, resolved, mean)])


def kpi_drilldown_rollup(spark: SparkSession, root: str, tag: str | None = None) -> DataFrame:
    """Tickets, resolved and mean reply by group and priority with group subtotals and a total."""
    base = _sliced(_base(spark, root), tag)
    out = base.rollup("group_id", "priority").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("is_resolved").alias("resolved"),
        F.avg("reply_minutes").alias("mean_reply_minutes"),
    )
    return _with_grand_total(out.select("level", "group_id", "priority", "tickets", "resolved", "mean_reply_minutes"))


def kpi_drilldown_cube(spark: SparkSession, root: str, tag: str | None = None) -> DataFrame:
    """Tickets, resolved and mean resolution for every channel/priority combination and margin."""
    base = _sliced(_base(spark, root), tag)
    out = base.cube("channel", "priority").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("is_resolved").alias("resolved"),
        F.avg(F.when(F.col("is_resolved"), F.col("full_resolution_minutes"))).alias("mean_resolution_minutes"),
    )
    return _with_grand_total(out.select("level", "channel", "priority", "tickets", "resolved", "mean_resolution_minutes"))


# --------------------------------------------------------------------------- organisations, tags


def top_organizations(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` organisations by tickets (ties by id) with their open count."""
    agg = (
        _base(spark, root)
        .filter(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(~F.col("is_resolved")).alias("open"))
    )
    order = [F.col("tickets").desc(), F.col("organization_id").asc()]
    return agg.orderBy(*order).limit(top).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "organization_id", "tickets", "open"
    )


def distinct_tags(col: str = "tags"):
    """A ticket's distinct non-NULL tags, compared exactly."""
    return F.array_distinct(F.filter(F.col(col), lambda t: t.isNotNull()))


def tag_trend(spark: SparkSession, root: str) -> DataFrame:
    """Tickets carrying each tag per month of creation (a repeated tag counts once)."""
    base = _base(spark, root)
    return (
        base.select(period_start(F.col("created_at"), "month").alias("month_start"), F.explode(distinct_tags()).alias("tag"))
        .groupBy("month_start", "tag")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Tickets carrying both tags of each unordered pair (tag_a < tag_b by code point)."""
    base = _base(spark, root).select(F.array_sort(distinct_tags()).alias("t"))
    pairs = base.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("t"),
                    lambda x, i: F.transform(
                        F.slice(F.col("t"), i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                        lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("tickets")
    )


def sla_compliance_by_group(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Reply and resolution SLA outcomes per agent group and month of creation, with rates.

    The view a team lead uses to see which queue misses its targets and since when.
    """
    outcomes = sla_outcomes(_base(spark, root), landed.sla_targets(spark, root), as_of_literal(as_of))
    agg = outcomes.groupBy("group_id", period_start(F.col("created_at"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("tickets"),
        *[
            F.count_if(F.col(f"{t}_outcome") == o).alias(f"{t}_{o}")
            for t in ("reply", "resolution")
            for o in ("met", "breached")
        ],
    )
    return agg.select(
        "group_id",
        "month_start",
        "tickets",
        "reply_met",
        "reply_breached",
        rate(F.col("reply_met"), F.col("reply_breached")).alias("reply_rate"),
        "resolution_met",
        "resolution_breached",
        rate(F.col("resolution_met"), F.col("resolution_breached")).alias("resolution_rate"),
    )


def first_reply_by_hour(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Reply SLA outcomes by ISO weekday (1 = Monday) and UTC hour of creation, for staffing.

    Shows the hours whose tickets wait longest for a first reply. Only
    weekday/hour cells with tickets appear.
    """
    outcomes = sla_outcomes(_base(spark, root), landed.sla_targets(spark, root), as_of_literal(as_of))
    agg = outcomes.groupBy(
        (F.weekday("created_at") + 1).cast("int").alias("day_of_week"), F.hour("created_at").cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("reply_outcome") == "met").alias("reply_met"),
        F.count_if(F.col("reply_outcome") == "breached").alias("reply_breached"),
        F.avg("reply_minutes").alias("mean_reply_minutes"),
    )
    return agg.select(
        "day_of_week", "hour", "tickets", "reply_met", "reply_breached",
        rate(F.col("reply_met"), F.col("reply_breached")).alias("reply_rate"), "mean_reply_minutes",
    )
