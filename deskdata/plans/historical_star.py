"""A star model that keeps history: every ticket version with its people as they stood then.

The fact has one row per ticket version; the user dimension has one row per
user version, keyed by user id and ``valid_from``. A report of any past moment
reads the ticket versions in force then and joins the people they carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.operators.publish import CheckFailed, publish, read_current, require_unique_keys, write_version
from deskdata.operators.versions import version_history
from deskdata.sources import landed

HISTORY_TABLES = ("fact_ticket_version", "dim_user_version")


def user_versions(users: DataFrame) -> DataFrame:
    """The user version dimension, with the moments ``held_from`` to ``held_to`` at which each version counts.

    A user's first version also stands for the time before it (``held_from`` NULL).
    """
    columns = ["email", "name", "role", "active", "last_login_at", "organization_id"]
    history = version_history(users.select("run_id", "page_no", "pos", "id", "updated_at", *columns))
    first = F.row_number().over(Window.partitionBy("id").orderBy("valid_from")) == 1
    return history.select(
        F.col("id").alias("user_id"), "valid_from", "valid_to", *columns,
        F.when(~first, F.col("valid_from")).alias("held_from"), F.col("valid_to").alias("held_to"),
    )


def with_user_then(facts: DataFrame, users: DataFrame, role: str, attributes: dict[str, str]) -> DataFrame:
    """Add the version of the user in ``<role>_id`` that was in force at each row's ``valid_from``.

    An equi-join on the user with the interval as a further condition: each
    row finds one version at most, and a user behind very many tickets is
    split by the skew join.
    """
    held = users.select(
        F.col("user_id").alias("_user"), F.col("held_from").alias("_from"), F.col("held_to").alias("_to"),
        F.col("valid_from").alias(f"{role}_valid_from"), *[F.col(c).alias(name) for c, name in attributes.items()],
    )
    at = F.col("valid_from")
    in_force = (
        (F.col(f"{role}_id") == F.col("_user"))
        & (F.col("_from").isNull() | (F.col("_from") <= at))
        & (F.col("_to").isNull() | (at < F.col("_to")))
    )
    return facts.join(held, in_force, "left").drop("_user", "_from", "_to")


def ticket_version_facts(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """One row per ticket version with its requester and assignee as they stood at its start."""
    columns = ["status", "priority", "group_id", "requester_id", "assignee_id"]
    facts = version_history(tickets.select("run_id", "page_no", "pos", "id", "updated_at", *columns)).select(
        F.col("id").alias("ticket_id"), "valid_from", "valid_to", *columns
    )
    facts = with_user_then(facts, users, "requester", {"organization_id": "requester_organization_id"})
    facts = with_user_then(facts, users, "assignee", {"role": "assignee_role", "active": "assignee_active"})
    return facts.select(
        "ticket_id", "valid_from", "valid_to", "status", "priority", "group_id",
        "requester_id", "requester_valid_from", "requester_organization_id",
        "assignee_id", "assignee_valid_from", "assignee_role", "assignee_active",
    )


def require_one_user_version(facts: DataFrame, users: DataFrame) -> None:
    """Fail unless every reference to a known user names exactly one row of the dimension."""
    require_unique_keys(users, ["user_id", "valid_from"], "user versions")
    references = F.array(*[F.struct(F.col(f"{r}_id").alias("user_id"), F.col(f"{r}_valid_from").alias("at")) for r in ("requester", "assignee")])
    used = facts.select(F.explode(references).alias("r")).select("r.*").filter("user_id IS NOT NULL").distinct()
    held = users.groupBy("user_id").agg(F.collect_set("valid_from").alias("starts"))
    lost = used.join(held, "user_id", "left").filter(
        F.when(F.col("starts").isNull(), F.col("at").isNotNull()).otherwise(F.coalesce(~F.array_contains("starts", F.col("at")), F.lit(True)))
    )
    bad = lost.select("user_id", "at").limit(5).collect()
    if bad:
        raise CheckFailed(f"references without exactly one user version: {[tuple(r) for r in bad]}")


def build_historical_star(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write both tables as one version, check every user reference, publish; rows per table."""
    dimension = user_versions(landed.user_records(spark, root))
    base = write_version({"dim_user_version": dimension}, target)
    users = spark.read.parquet(f"{base}/dim_user_version")
    ticket_version_facts(landed.ticket_versions(spark, root), users).write.parquet(f"{base}/fact_ticket_version")
    require_one_user_version(spark.read.parquet(f"{base}/fact_ticket_version"), users)
    return publish(spark, target, base, HISTORY_TABLES)


def historical_star_model(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the historical star model into a fresh folder; its ticket version fact."""
    target = fresh_dir(spark, "historical-star")
    build_historical_star(spark, root, target)
    return read_current(spark, target, "fact_ticket_version")
