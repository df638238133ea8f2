"""The star model behind the dashboards.

``fact_ticket`` has one row per ticket's current state (deleted included)
with its channel, people, durations and resolution. Dimensions cover every
value the fact references: users in three roles (including referenced users
never fetched), UTC dates, channels and agent groups (including group ids
the group list lacks). ``tag_bridge`` links tickets and tags.

``build_star_model`` writes all six tables as one version, checks that every
non-NULL user, group and channel in the fact resolves to exactly one
dimension row, and only then publishes.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.functions.time import as_of_literal
from deskdata.operators.publish import CheckFailed, publish, write_version
from deskdata.operators.tickets import ticket_state
from deskdata.operators.versions import latest_version
from deskdata.plans.kpis import distinct_tags
from deskdata.sources import landed

STAR_TABLES = ("fact_ticket", "dim_user", "dim_date", "dim_channel", "dim_group", "tag_bridge")


def _state(spark: SparkSession, root: str) -> DataFrame:
    return ticket_state(landed.ticket_versions(spark, root))


def _users(spark: SparkSession, root: str) -> DataFrame:
    return latest_version(landed.user_records(spark, root))


def fact_ticket_of(state: DataFrame) -> DataFrame:
    return state.select(
        "ticket_id",
        "created_at",
        "created_date",
        "status",
        "is_resolved",
        "resolved_at",
        "priority",
        "type",
        "channel",
        "requester_id",
        "assignee_id",
        "group_id",
        "organization_id",
        "brand_id",
        "has_metrics",
        "reply_minutes",
        "full_resolution_minutes",
        "reply_minutes_business",
        "reopens",
        "replies",
        F.coalesce(F.size(distinct_tags()), F.lit(0)).cast("int").alias("tag_count"),
    )


def fact_ticket(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticket's current state with channel, people, durations and resolution."""
    return fact_ticket_of(_state(spark, root))


def dim_user_of(state: DataFrame, users: DataFrame) -> DataFrame:
    refs = (
        state.select(F.explode(F.array("requester_id", "submitter_id", "assignee_id")).alias("user_id"))
        .filter(F.col("user_id").isNotNull())
        .distinct()
    )
    known = users.select(
        F.col("id").alias("user_id"), "name", "email", "role", "active", "organization_id", F.lit(True).alias("is_known")
    )
    return (
        refs.join(known, "user_id", "full")
        .select(
            "user_id", "name", "email", "role", "active", "organization_id",
            F.coalesce(F.col("is_known"), F.lit(False)).alias("is_known"),
        )
    )


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    """Users in requester, submitter and assignee roles, referenced-but-unfetched ones included."""
    return dim_user_of(_state(spark, root), _users(spark, root))


def dim_date_of(versions: DataFrame, as_of) -> DataFrame:
    first = versions.agg(F.min("created_at").alias("first"))
    days = first.filter(F.col("first").isNotNull()).select(
        F.explode(
            F.when(
                F.to_date("first") <= F.to_date(as_of),
                F.sequence(F.to_date("first"), F.to_date(as_of), F.expr("INTERVAL 1 DAY")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("date")
    )
    dow = (F.weekday("date") + 1).cast("int")
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
        F.date_sub("date", F.weekday("date")).alias("week_start"),
        F.trunc("date", "month").alias("month_start"),
    )


def dim_date(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """One row per UTC day from the first ticket creation through ``as_of``."""
    return dim_date_of(landed.ticket_versions(spark, root), as_of_literal(as_of))


def dim_channel_of(state: DataFrame) -> DataFrame:
    return state.groupBy("channel").agg(F.min("created_at").alias("first_created_at"))


def dim_channel(spark: SparkSession, root: str) -> DataFrame:
    """Every channel a current ticket arrived through, with the first creation time on it."""
    return dim_channel_of(_state(spark, root))


def dim_group_of(state: DataFrame, groups: DataFrame) -> DataFrame:
    known = groups.select(F.col("id").alias("group_id"), "name", "deleted", F.lit(True).alias("is_known"))
    refs = state.select("group_id").filter(F.col("group_id").isNotNull()).distinct()
    return refs.join(known, "group_id", "full").select(
        "group_id", "name", "deleted", F.coalesce(F.col("is_known"), F.lit(False)).alias("is_known")
    )


def dim_group(spark: SparkSession, root: str) -> DataFrame:
    """Every agent group, plus group ids that tickets reference but the group list lacks."""
    return dim_group_of(_state(spark, root), landed.ticket_groups(spark, root))


def tag_bridge_of(state: DataFrame) -> DataFrame:
    return state.select("ticket_id", F.explode(distinct_tags()).alias("tag"))


def tag_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each (current ticket, tag) pair once."""
    return tag_bridge_of(_state(spark, root))


def _unresolved(fact: DataFrame, column: str, dim: DataFrame, key: str) -> DataFrame:
    """Fact values that do not resolve to exactly one dimension row."""
    counts = dim.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    values = fact.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    return values.join(counts, values["_v"] == counts["_k"], "left").filter(
        F.col("_n").isNull() | (F.col("_n") != 1)
    ).select(F.lit(column).alias("reference"), F.col("_v").cast("string").alias("value"))


def build_star(spark: SparkSession, root: str, target: str, as_of: datetime | str | None = None) -> DataFrame:
    """Write the six star tables as one version, check references, publish; rows per table."""
    state = _state(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {
            "fact_ticket": fact_ticket_of(state),
            "dim_user": dim_user_of(state, _users(spark, root)),
            "dim_date": dim_date_of(landed.ticket_versions(spark, root), as_of_literal(as_of)),
            "dim_channel": dim_channel_of(state),
            "dim_group": dim_group_of(state, landed.ticket_groups(spark, root)),
            "tag_bridge": tag_bridge_of(state),
        }
        base = write_version(tables, target)
    finally:
        state.unpersist()
    t = {n: spark.read.parquet(f"{base}/{n}") for n in STAR_TABLES}
    fact = t["fact_ticket"]
    problems = reduce(
        DataFrame.unionByName,
        [
            _unresolved(fact, c, t["dim_user"], "user_id") for c in ("requester_id", "assignee_id")
        ]
        + [
            _unresolved(fact, "group_id", t["dim_group"], "group_id"),
            _unresolved(fact, "channel", t["dim_channel"], "channel"),
        ],
    ).limit(5).collect()
    if problems:
        raise CheckFailed(f"fact references without exactly one dimension row: {problems}")
    return publish(spark, target, base, STAR_TABLES)


def build_star_model(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the star model into a fresh folder; rows written per table."""
    return build_star(spark, root, fresh_dir(spark, "star"))


# --------------------------------------------------------------------------- related checks


def attach_metric_sets(spark: SparkSession, root: str) -> DataFrame:
    """Nest each current ticket's newest separately landed metric record under it.

    The metric records stand in for a feed that lands apart from tickets:
    every non-NULL ``metric_set`` with its row's arrival. Per metric ticket
    id the record with the latest metric ``updated_at`` wins (earliest
    arrival on ties); every current ticket keeps its row, NULL when no record
    matches.
    """
    versions = landed.ticket_versions(spark, root)
    metrics = versions.filter(F.col("metric_set").isNotNull()).select(
        "run_id", "page_no", "pos",
        F.col("metric_set.ticket_id").alias("metric_ticket_id"),
        F.col("metric_set.updated_at").alias("metric_updated_at"),
        F.col("metric_set.reply_time_in_minutes.calendar").alias("reply_minutes"),
        F.col("metric_set.full_resolution_time_in_minutes.calendar").alias("full_resolution_minutes"),
    )
    newest = latest_version(
        metrics.filter(F.col("metric_ticket_id").isNotNull()), keys=("metric_ticket_id",), version="metric_updated_at"
    )
    current = latest_version(versions.select("run_id", "page_no", "pos", "id", "updated_at")).select(
        F.col("id").alias("ticket_id")
    )
    m = newest.select(
        F.col("metric_ticket_id").alias("ticket_id"),
        F.struct("metric_updated_at", "reply_minutes", "full_resolution_minutes").alias("metric_set"),
    )
    return current.join(m, "ticket_id", "left").select(
        "ticket_id",
        F.col("metric_set.metric_updated_at").alias("metric_updated_at"),
        F.col("metric_set.reply_minutes").alias("reply_minutes"),
        F.col("metric_set.full_resolution_minutes").alias("full_resolution_minutes"),
    )


def referential_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Per reference kind: current tickets with a value, those pointing at nothing known, distinct such values."""
    state = _state(spark, root)
    kinds = ("requester", "submitter", "assignee", "group", "problem", "follow_up")
    every_kind = spark.createDataFrame([(k, None, 0) for k in kinds], "reference string, value long, tickets long")
    refs = state.select(
        F.explode(
            F.array(
                F.struct(F.lit("requester").alias("reference"), F.col("requester_id").alias("value")),
                F.struct(F.lit("submitter").alias("reference"), F.col("submitter_id").alias("value")),
                F.struct(F.lit("assignee").alias("reference"), F.col("assignee_id").alias("value")),
                F.struct(F.lit("group").alias("reference"), F.col("group_id").alias("value")),
                F.struct(F.lit("problem").alias("reference"), F.col("problem_id").alias("value")),
                F.struct(F.lit("follow_up").alias("reference"), F.col("source_ticket_id").alias("value")),
            )
        ).alias("r")
    ).select("r.reference", "r.value").filter(F.col("value").isNotNull())
    # many tickets share a value: count them first, then look up each value once
    refs = refs.groupBy("reference", "value").agg(F.count(F.lit(1)).alias("tickets")).unionByName(every_kind)
    user_ids = _users(spark, root).select(F.col("id").alias("_id"))
    group_ids = landed.ticket_groups(spark, root).select(F.col("id").alias("_id"))
    ticket_ids = state.select(F.col("ticket_id").alias("_id"))
    known = reduce(
        DataFrame.unionByName,
        [user_ids.select(F.lit(k).alias("_ref"), "_id") for k in ("requester", "submitter", "assignee")]
        + [group_ids.select(F.lit("group").alias("_ref"), "_id")]
        + [ticket_ids.select(F.lit(k).alias("_ref"), "_id") for k in ("problem", "follow_up")],
    ).withColumn("_hit", F.lit(True))
    joined = refs.join(known, (refs["reference"] == known["_ref"]) & (refs["value"] == known["_id"]), "left")
    orphan = F.col("_hit").isNull()
    return joined.groupBy("reference").agg(
        F.sum("tickets").alias("checked"),
        F.sum(F.when(orphan, F.col("tickets")).otherwise(0)).alias("orphans"),
        F.count(F.when(orphan, F.col("value"))).alias("orphan_ids"),
    )


def user_login_recency(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per role: users, active ones, never logged in, and logged in within 30 days of ``as_of``."""
    a = as_of_literal(as_of)
    users = _users(spark, root)
    recent = (F.col("last_login_at") >= a - F.expr("INTERVAL 30 DAYS")) & (F.col("last_login_at") <= a)
    return users.groupBy("role").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("active")).alias("active_users"),
        F.count_if(F.col("last_login_at").isNull()).alias("never_logged_in"),
        F.count_if(recent).alias("recent_30d"),
    )
