"""Measures for coaching, slicing and trust: where agents need help, every KPI per
value of every ticket dimension, and how far reported months changed afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskdata.functions.time import as_of_literal, period_start
from deskdata.operators.joins import broadcast_if_small
from deskdata.operators.reuse import materialize
from deskdata.operators.sla import rate, sla_outcomes, with_targets
from deskdata.operators.tickets import is_resolved, kpi_base
from deskdata.plans.kpis import stored_users
from deskdata.sources import landed


def _tags() -> Column:
    """A ticket's distinct tags; an empty list when it has none."""
    return F.coalesce(F.array_distinct(F.filter("tags", lambda t: t.isNotNull())), F.array().cast("array<string>"))


# --------------------------------------------------------------------------- agents and topics


def agent_skill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and tag: median resolution minutes and reopen rate against everyone's for that tag.

    Tickets are first counted per agent, tag and duration, so a tag on a third
    of all tickets reaches the medians as its distinct durations only.
    """
    base = kpi_base(landed.ticket_versions(spark, root)).filter(
        F.col("is_resolved") & F.col("assignee_id").isNotNull() & F.col("full_resolution_minutes").isNotNull()
    )
    times = (
        base.select("assignee_id", F.explode(_tags()).alias("tag"), F.col("full_resolution_minutes").alias("minutes"), "reopens")
        .groupBy("assignee_id", "tag", "minutes")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("reopens") > 0).alias("reopened"))
    )

    def summary(prefix: str) -> list[Column]:
        return [
            F.percentile(F.col("minutes").cast("double"), F.lit(0.5), F.col("n")).alias(f"{prefix}median_minutes"),
            (F.sum("reopened") / F.sum("n")).alias(f"{prefix}reopen_rate"),
        ]

    agents = times.groupBy("assignee_id", "tag").agg(F.sum("n").alias("tickets"), *summary(""))
    everyone = times.groupBy("tag").agg(*summary("tag_"))
    names = stored_users(spark, root).select(F.col("id").alias("assignee_id"), "name")
    return agents.join(everyone, "tag").join(names, "assignee_id", "left").select(
        "assignee_id",
        "tag",
        "name",
        "tickets",
        "median_minutes",
        "tag_median_minutes",
        F.try_divide("median_minutes", "tag_median_minutes").alias("ratio"),
        "reopen_rate",
        "tag_reopen_rate",
    )


# --------------------------------------------------------------------------- slices


def _dimensions() -> dict[str, Column]:
    """Ticket dimensions with one value per ticket, as text. Tags come on top."""
    return {
        "priority": F.col("priority"),
        "type": F.col("type"),
        "channel": F.col("channel"),
        "group": F.col("group_id").cast("string"),
        "assignee": F.col("assignee_id").cast("string"),
        "organization": F.col("organization_id").cast("string"),
        "brand": F.col("brand_id").cast("string"),
        "month": F.date_format("created_at", "yyyy-MM"),
    }


def _matches(dimension: str, value: str | None) -> Column:
    if dimension == "tag":
        return F.size(_tags()) == 0 if value is None else F.array_contains(_tags(), value)
    return _dimensions()[dimension].eqNullSafe(F.lit(value))


def kpi_slices(spark: SparkSession, root: str, slicer: Sequence[tuple[str, str | None]] = ()) -> DataFrame:
    """Volume, resolution and business-hours SLA figures per value of every ticket dimension.

    ``slicer`` holds (dimension, value) pairs; only tickets matching all of
    them count. Each ticket becomes one narrow row per dimension, summed
    before the shuffle.
    """
    base = kpi_base(landed.ticket_versions(spark, root))
    for dimension, value in slicer:
        base = base.filter(_matches(dimension, value))
    tickets = with_targets(base, landed.sla_targets(spark, root))
    reply = F.col("reply_minutes_business")
    resolution = F.when(F.col("is_resolved"), F.col("full_resolution_minutes_business"))

    def cell(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"))

    tags = F.when(F.size(_tags()) > 0, _tags()).otherwise(F.array(F.lit(None).cast("string")))
    cells = F.concat(F.array(*[cell(d, v) for d, v in _dimensions().items()]), F.transform(tags, lambda t: cell("tag", t)))
    rows = tickets.select(
        F.explode(cells).alias("cell"),
        "is_resolved",
        reply.alias("reply"),
        (reply <= F.col("reply_target")).alias("reply_met"),
        (resolution <= F.col("resolution_target")).alias("resolution_met"),
    )
    sums = rows.groupBy("cell.dimension", "cell.value").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("is_resolved").alias("resolved"),
        F.count_if("reply_met").alias("reply_met"),
        F.count_if(~F.col("reply_met")).alias("reply_breached"),
        F.count_if("resolution_met").alias("resolution_met"),
        F.count_if(~F.col("resolution_met")).alias("resolution_breached"),
        F.avg("reply").alias("mean_reply_minutes"),
    )
    return sums.select(
        "dimension",
        "value",
        "tickets",
        "resolved",
        "reply_met",
        "reply_breached",
        rate(F.col("reply_met"), F.col("reply_breached")).alias("reply_rate"),
        "resolution_met",
        "resolution_breached",
        rate(F.col("resolution_met"), F.col("resolution_breached")).alias("resolution_rate"),
        "mean_reply_minutes",
    )


# --------------------------------------------------------------------------- causes of SLA changes


def sla_change_drivers(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """What moved SLA compliance from one month to the next, per value of every ticket dimension.

    A value moves the overall rate by its own rate (``rate_effect``) or by its
    share of the tickets (``mix_effect``); within a dimension the effects of
    all values sum to the month's ``change``. Tickets are summed per month
    first, and all comparisons work on those sums.
    """
    outcomes = sla_outcomes(kpi_base(landed.ticket_versions(spark, root)), landed.sla_targets(spark, root), as_of_literal(as_of))
    cells = F.array(*[
        F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in {"all": F.lit(None).cast("string"), **_dimensions()}.items() if d != "month"
    ])
    targets = F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"{t}_outcome").alias("outcome")) for t in ("reply", "resolution")
    ])
    rows = outcomes.select(period_start(F.col("created_at"), "month").alias("month_start"), cells.alias("cells"), F.explode(targets).alias("t"))
    rows = rows.filter(F.col("t.outcome").isin("met", "breached")).select("month_start", "t.*", F.inline("cells"))
    key = ["target", "month_start", "dimension", "value"]
    monthly = materialize(rows.groupBy(*key).agg(F.count("*").alias("n"), F.count_if(F.col("outcome") == "met").alias("met")))

    # Each month's sums stand once as the month itself and once as the one before the next.
    after = F.explode(F.array(F.lit(0), F.lit(1))).alias("after")
    pairs = monthly.select("*", after).withColumn("month_start", F.add_months("month_start", F.col("after")))
    pairs = pairs.groupBy(*key).agg(*[
        F.coalesce(F.sum(F.when(F.col("after") == a, F.col(c))), F.lit(0)).alias(f"{c}{1 - a}") for a in (0, 1) for c in ("n", "met")
    ])
    every = ("n1", "met1", "n0", "met0")
    total = pairs.filter("dimension = 'all' AND n1 > 0 AND n0 > 0").select("target", "month_start", *[F.col(c).alias(f"all_{c}") for c in every])
    both = pairs.filter("dimension <> 'all'").join(broadcast_if_small(total), ["target", "month_start"])
    w1, w0 = F.col("n1") / F.col("all_n1"), F.col("n0") / F.col("all_n0")
    own1, own0 = F.try_divide("met1", "n1"), F.try_divide("met0", "n0")
    r1, r0 = F.coalesce(own1, own0), F.coalesce(own0, own1)
    all1, all0 = F.col("all_met1") / F.col("all_n1"), F.col("all_met0") / F.col("all_n0")
    return both.select(
        *key,
        F.col("n1").alias("tickets"),
        F.round(all1 - all0, 9).alias("change"),
        F.round((r1 - r0) * (w0 + w1) / 2, 9).alias("rate_effect"),
        F.round((w1 - w0) * (r0 + r1 - all0 - all1) / 2, 9).alias("mix_effect"),
    )


# --------------------------------------------------------------------------- restated months


def _month(t: Column) -> Column:
    """Months since year 0, in UTC."""
    return F.year(t) * 12 + F.month(t) - 1


def _closing_month(t: Column) -> Column:
    """The first month whose end (midnight after its last day) is at or after ``t``."""
    return _month(t - F.expr("INTERVAL '0.000001' SECOND"))


def kpi_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Per month: tickets created, resolved and open as known at month end, and as known now.

    A version of a ticket is in force from the month it counts in until a
    better one (newer, or as new and earlier delivered) counts too. So every
    version adds a few dated events, whatever the number of months, and only
    monthly sums are accumulated.
    """
    pages = (
        landed.landed_pages(spark, root)
        .filter(F.col("entity") == "tickets")
        .groupBy("run_id", "page_no")
        .agg(F.min("fetched_at").alias("known_at"))
    )
    known = (
        landed.ticket_versions(spark, root)
        .select("run_id", "page_no", "pos", "id", "updated_at", "created_at", "status", F.col("metric_set.solved_at").alias("solved_at"))
        .join(pages, ["run_id", "page_no"])
    )
    better = (
        Window.partitionBy("id")
        .orderBy(F.desc("updated_at"), "run_id", "page_no", "pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    views = {
        "actual": _closing_month(F.col("updated_at")),
        "reported": _closing_month(F.greatest("updated_at", "known_at")),
    }
    spans = F.array(*[
        F.struct(F.lit(view).alias("view"), start.alias("start"), F.min(start).over(better).alias("stop")) for view, start in views.items()
    ])
    held = known.withColumn("spans", spans).filter(F.col("status") != "deleted").withColumn("span", F.explode("spans"))
    start, stop = F.col("span.start"), F.col("span.stop")
    held = held.filter(stop.isNull() | (start < stop))

    def event(measure: str, month: Column, n: int) -> Column:
        return F.struct(F.lit(measure).alias("measure"), month.alias("month"), F.lit(n).alias("n"))

    def in_force(month: Column) -> Column:
        return F.when((month >= start) & (stop.isNull() | (month < stop)), month)

    resolved_at = F.when(is_resolved(F.col("status")), F.coalesce("solved_at", "updated_at"))
    opened = F.when(~is_resolved(F.col("status")), start)
    events = held.select("span.view", F.explode(F.array(
        event("created", in_force(_month(F.col("created_at"))), 1),
        event("resolved", in_force(_month(resolved_at)), 1),
        event("open", opened, 1),
        event("open", F.when(opened.isNotNull(), stop), -1),
    )).alias("e")).select("view", "e.*").filter("month IS NOT NULL")
    columns = [(m, v) for m in ("created", "resolved", "open") for v in ("reported", "actual")]
    sums = events.groupBy("month").agg(*[
        F.sum(F.when((F.col("measure") == m) & (F.col("view") == v), F.col("n"))).alias(f"{m}_{v}") for m, v in columns
    ])
    ends = known.agg(F.min(_closing_month(F.col("known_at"))).alias("first"), F.max(_month(F.col("updated_at"))).alias("last"))
    months = ends.filter("first <= last").select(F.explode(F.sequence("first", "last")).alias("month"), F.lit(True).alias("shown"))
    # One row per month from here on, so a single ordered window is small.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    series = months.join(sums, "month", "full")
    for view in ("reported", "actual"):
        series = series.withColumn(f"open_{view}", F.sum(f"open_{view}").over(so_far))
    return series.filter("shown").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month_start"),
        *[F.coalesce(f"{m}_{v}", F.lit(0)).cast("bigint").alias(f"{m}_{v}") for m, v in columns],
    )
