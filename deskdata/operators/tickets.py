"""The current state of every ticket, with the columns the measures use.

``ticket_state`` reduces the version feed to one row per ticket (newest
``updated_at``, earliest arrival on ties) and derives the shared business
rules once:

* *resolved* means status ``solved`` or ``closed``; every other status is open;
* ``resolved_at`` is ``coalesce(metric_set.solved_at, updated_at)`` for
  resolved tickets and NULL for open ones;
* ``priority`` is lower-cased and trimmed (the feed carries a stray "High").

Only the narrow columns are projected before the shuffle, so the wide
payload (descriptions of tens of KB) never crosses the network.
``kpi_base`` drops deleted tickets, which no measure counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskdata.operators.versions import latest_version

RESOLVED_STATUSES = ("solved", "closed")
OPEN_STATUSES = ("new", "open", "pending", "hold")


def is_resolved(status: Column) -> Column:
    return status.isin(*RESOLVED_STATUSES)


def normalised_priority(priority: Column) -> Column:
    return F.lower(F.trim(priority))


def narrow_versions(versions: DataFrame) -> DataFrame:
    """The columns of ticket records that the measures use."""
    m = "metric_set"
    return versions.select(
        "run_id",
        "page_no",
        "pos",
        F.col("id").alias("ticket_id"),
        "updated_at",
        "created_at",
        "status",
        F.col("priority").alias("raw_priority"),
        "type",
        F.col("via.channel").alias("channel"),
        F.col("via.source.rel").alias("via_rel"),
        F.col("via.source.from.ticket_id").alias("source_ticket_id"),
        "requester_id",
        "submitter_id",
        "assignee_id",
        "group_id",
        "organization_id",
        "brand_id",
        "problem_id",
        F.col(m).isNotNull().alias("has_metrics"),
        F.col(f"{m}.solved_at").alias("solved_at"),
        F.col(f"{m}.reply_time_in_minutes.calendar").alias("reply_minutes"),
        F.col(f"{m}.reply_time_in_minutes.business").alias("reply_minutes_business"),
        F.col(f"{m}.first_resolution_time_in_minutes.calendar").alias("first_resolution_minutes"),
        F.col(f"{m}.first_resolution_time_in_minutes.business").alias(
            "first_resolution_minutes_business"
        ),
        F.col(f"{m}.full_resolution_time_in_minutes.calendar").alias("full_resolution_minutes"),
        F.col(f"{m}.full_resolution_time_in_minutes.business").alias(
            "full_resolution_minutes_business"
        ),
        F.col(f"{m}.reopens").alias("reopens"),
        F.col(f"{m}.replies").alias("replies"),
        F.col(f"{m}.group_stations").alias("group_stations"),
        "tags",
        "subject",
    )


def ticket_state(versions: DataFrame) -> DataFrame:
    """One row per ticket id: its current version with derived columns, deleted included."""
    return derived(latest_version(narrow_versions(versions), keys=("ticket_id",)))


def derived(current: DataFrame) -> DataFrame:
    """Current tickets in narrow columns, with the shared business rules as columns."""
    resolved = is_resolved(F.col("status"))
    return (
        current.withColumn("is_resolved", resolved)
        .withColumn(
            "resolved_at",
            F.when(resolved, F.coalesce(F.col("solved_at"), F.col("updated_at"))),
        )
        .withColumn("priority", normalised_priority(F.col("raw_priority")))
        .withColumn("created_date", F.to_date("created_at"))
    )


def kpi_base(versions: DataFrame) -> DataFrame:
    """Current tickets that the measures count: every status except ``deleted``."""
    return ticket_state(versions).filter(F.col("status") != "deleted")
