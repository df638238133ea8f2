"""Version history and feed quality.

Every distinct ``(id, updated_at)`` is a version, represented by its first
arrival; ordering versions by ``updated_at`` gives each a validity interval,
so any past moment's state can be read and time spent per status summed.
Feed-quality jobs measure how late records land and how often a run
delivers something older than an earlier run already did.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskdata.functions.time import as_of_literal, micros_between
from deskdata.operators.reuse import materialize
from deskdata.operators.stats import refined_percentiles
from deskdata.operators.tickets import OPEN_STATUSES
from deskdata.operators.versions import version_history
from deskdata.sources import landed


def ticket_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct ticket version with valid_from, exclusive valid_to and is_current."""
    h = version_history(
        landed.ticket_versions(spark, root).select(
            "run_id", "page_no", "pos", "id", "updated_at", "status", "priority", "assignee_id", "group_id"
        )
    )
    return h.select("id", "valid_from", "valid_to", "is_current", "status", "priority", "assignee_id", "group_id")


def user_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct user version with its validity interval."""
    h = version_history(
        landed.user_records(spark, root).select(
            "run_id", "page_no", "pos", "id", "updated_at", "email", "name", "role", "active", "last_login_at"
        )
    )
    return h.select("id", "valid_from", "valid_to", "is_current", "email", "name", "role", "active", "last_login_at")


def status_durations(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Whole seconds each ticket spent in each status (the newest version lasts until ``as_of``)."""
    h = ticket_version_history(spark, root)
    end = F.coalesce(F.col("valid_to"), as_of_literal(as_of))
    secs = F.floor(micros_between(F.col("valid_from"), end) / F.lit(1_000_000)).cast("bigint")
    return h.groupBy(F.col("id").alias("ticket_id"), "status").agg(
        F.sum(secs).cast("bigint").alias("seconds"), F.count(F.lit(1)).alias("versions")
    )


def _report_moments(first: Column, a: Column) -> Column:
    """Month starts after ``first`` up to ``a``, plus ``a`` itself, as an array of timestamps."""
    start = F.add_months(F.date_trunc("month", first), 1).cast("timestamp")
    last = F.date_trunc("month", a)
    months = F.when(start <= last, F.sequence(start, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<timestamp>")
    )
    return F.array_union(months, F.array(a))


def _open_changes(spark: SparkSession, root: str, a: Column, keys=()) -> DataFrame:
    """+1 when an open-status version starts and -1 when it ends, up to ``a``, per reporting moment."""
    h = ticket_version_history(spark, root).filter(F.col("status").isin(*OPEN_STATUSES))
    changes = (
        h.select(
            *keys,
            F.explode(
                F.array(
                    F.struct(F.col("valid_from").alias("t"), F.lit(1).alias("d")),
                    F.struct(F.col("valid_to").alias("t"), F.lit(-1).alias("d")),
                )
            ).alias("c"),
        )
        .select(*keys, "c.t", "c.d")
        .filter(F.col("t").isNotNull() & (F.col("t") <= a))
    )
    month_start = F.date_trunc("month", F.col("t"))
    moment_of = F.least(
        F.when(month_start == F.col("t"), F.col("t")).otherwise(F.add_months(month_start, 1).cast("timestamp")), a
    )
    return changes.groupBy(*keys, moment_of.alias("moment")).agg(F.sum("d").alias("delta"))


def _accumulate(spine: DataFrame, deltas: DataFrame, keys=()) -> DataFrame:
    keyed = spine.withColumn("spine", F.lit(True)).unionByName(
        deltas.select(*keys, "moment", F.lit(False).alias("spine"))
    )
    keyed = keyed.groupBy(*keys, "moment").agg(F.max("spine").alias("spine"))
    on = [keyed[k].eqNullSafe(deltas[k]) for k in keys] + [keyed["moment"] == deltas["moment"]]
    joined = keyed.join(deltas, on, "left").select(*[keyed[k] for k in keys], keyed["moment"], "spine", "delta")
    running = Window.partitionBy(*keys).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return (
        joined.withColumn("open_tickets", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint"))
        .filter("spine")
        .select(*keys, "moment", "open_tickets")
    )


def historical_backlog(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Open tickets at each month start after the first update, and at ``as_of``, as they stood then.

    An open-status version adds +1 from its ``valid_from`` and -1 from its
    ``valid_to``. Each change is assigned to the first reporting moment at or
    after it; per-moment sums accumulate in time order, so ticket rows are
    aggregated once and only the moments reach the window.
    """
    a = as_of_literal(as_of)
    deltas = _open_changes(spark, root, a)
    first = landed.ticket_versions(spark, root).agg(F.min("updated_at").alias("first"))
    spine = first.filter(F.col("first").isNotNull()).select(F.explode(_report_moments(F.col("first"), a)).alias("moment"))
    return _accumulate(spine, deltas)


def backlog_by_group_history(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Open tickets per group at each month start after the first update, and at ``as_of``, from history.

    A ticket counts in the group of its version in force at the moment, so
    queue growth and moves between groups show as they happened. Every group
    with an open version gets the full series of moments (zero where empty).
    """
    a = as_of_literal(as_of)
    deltas = _open_changes(spark, root, a, keys=("group_id",))
    first = landed.ticket_versions(spark, root).select(F.min("updated_at")).scalar()
    groups = deltas.select("group_id").distinct()
    spine = groups.select("group_id", F.explode(_report_moments(first, a)).alias("moment"))
    return _accumulate(spine, deltas, keys=("group_id",))


def late_version_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: records, and those older than a version of the same ticket from an earlier run."""
    v = landed.ticket_versions(spark, root).select("run_id", "id", "updated_at")
    per_run = v.groupBy("id", "run_id").agg(F.max("updated_at").alias("_run_max"))
    earlier = Window.partitionBy("id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    bounds = per_run.select("id", "run_id", F.max("_run_max").over(earlier).alias("_seen"))
    counted = v.groupBy("run_id", "id", "updated_at").agg(F.count(F.lit(1)).alias("_n"))
    flagged = counted.join(bounds, ["id", "run_id"], "left")
    return flagged.groupBy("run_id").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(F.col("updated_at") < F.col("_seen"), F.col("_n"))), F.lit(0)).cast("bigint").alias("out_of_order"),
    )


def feed_freshness(spark: SparkSession, root: str, late_minutes: float = 1440.0) -> DataFrame:
    """Per run: records, median and max landing lag in minutes, and records later than a day."""
    v = landed.ticket_versions(spark, root).select("run_id", "page_no", "updated_at")
    pages = landed.landed_pages(spark, root).filter(F.col("entity") == "tickets").select(
        F.col("run_id").alias("_r"), F.col("page_no").alias("_p"), "fetched_at"
    )
    rows = v.join(pages, (v["run_id"] == pages["_r"]) & (v["page_no"] == pages["_p"]), "inner").select(
        "run_id", (micros_between(F.col("updated_at"), F.col("fetched_at")) / F.lit(60_000_000.0)).alias("lag")
    )
    stats = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("lag").alias("max_lag_minutes"),
        F.count_if(F.col("lag") > late_minutes).alias("late_records"),
    )
    median = refined_percentiles(rows, ["run_id"], "lag", {"median_lag_minutes": 0.5}, bucket_width=60.0)
    return stats.join(median, "run_id", "left").select(
        "run_id", "records", "median_lag_minutes", "max_lag_minutes", "late_records"
    )


def agent_handle_time(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per agent: tickets held in an open status and the time they were held, from version history.

    A version counts while it is assigned to the agent and its status is
    new, open, pending or hold, from its ``valid_from`` to the next version
    (or ``as_of``), in whole seconds.
    """
    a = as_of_literal(as_of)
    h = ticket_version_history(spark, root).filter(
        F.col("assignee_id").isNotNull() & F.col("status").isin(*OPEN_STATUSES) & (F.col("valid_from") < a)
    )
    end = F.least(F.coalesce(F.col("valid_to"), a), a)
    secs = F.floor(micros_between(F.col("valid_from"), end) / F.lit(1_000_000)).cast("bigint")
    agg = h.groupBy("assignee_id").agg(
        F.count_distinct("id").alias("tickets"),
        F.sum(secs).cast("bigint").alias("handle_seconds"),
        *[F.sum(F.when(F.col("status") == s, secs).otherwise(F.lit(0))).cast("bigint").alias(f"{s}_seconds") for s in OPEN_STATUSES],
    )
    return agg.select(
        "assignee_id",
        "tickets",
        "handle_seconds",
        *[f"{s}_seconds" for s in OPEN_STATUSES],
        (F.col("handle_seconds") / F.col("tickets") / F.lit(3600.0)).alias("mean_handle_hours"),
    )


def ticket_journeys(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Every step tickets take between (status, group) stays: how often, and how long they waited before it.

    A stay is an unbroken run of versions with the same status and group; it
    lasts until the next stay begins, the last one until ``as_of`` (its next
    status and group are NULL). Medians are exact, and no step's stays are
    gathered in one place.
    """
    h = ticket_version_history(spark, root).select("id", "valid_from", "status", "group_id")
    by_time = Window.partitionBy("id").orderBy("valid_from")
    state = F.struct("status", "group_id")
    stays = h.withColumn("before", F.lag(state).over(by_time)).filter(~F.col("before").eqNullSafe(state))
    stays = stays.withColumn("next", F.lead(F.struct("valid_from", "status", "group_id")).over(by_time))
    step = ["status", "group_id", "next_status", "next_group_id"]
    micros = micros_between(F.col("valid_from"), F.coalesce("next.valid_from", as_of_literal(as_of)))
    stays = materialize(stays.select(
        "id", "status", "group_id", F.col("next.status").alias("next_status"), F.col("next.group_id").alias("next_group_id"),
        micros.alias("micros"), (micros / F.lit(1_000_000.0)).alias("seconds"),
    ))
    per_ticket = stays.groupBy("id", *step).agg(F.count("*").alias("stays"), F.sum(F.col("micros").cast("decimal(20,0)")).alias("micros"))
    totals = per_ticket.groupBy(*step).agg(
        F.sum("stays").alias("stays"), F.count("*").alias("tickets"), (F.sum("micros").cast("double") / 1_000_000).alias("total_seconds")
    )
    medians = refined_percentiles(stays, step, "seconds", {"median_seconds": 0.5}, bucket_width=3600.0)
    return totals.join(medians, [totals[c].eqNullSafe(medians[c]) for c in step]).select(
        *[totals[c] for c in step], "stays", "tickets", "median_seconds", "total_seconds"
    )
