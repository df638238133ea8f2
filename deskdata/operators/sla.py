"""SLA outcomes per ticket.

A policy is a small table of priority, reply target and resolution target in
minutes; a ticket whose normalised priority is NULL or not in the policy
takes the ``low`` row. Each target has exactly one outcome:

* ``unmeasured`` when the ticket has no metric set;
* with a recorded duration: ``met`` at or under target, else ``breached``
  (the resolution duration counts only for resolved tickets);
* with none: a resolved ticket is ``unmeasured``; an open one is
  ``breached`` once its age at ``as_of`` exceeds the target, else ``pending``.

The policy is fixed-size reference data, so it is broadcast after a size
check and the fallback row is read through a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskdata.functions.time import MICROS_PER_MINUTE, micros_between, whole_minutes_between
from deskdata.operators.joins import broadcast_if_small

FALLBACK_PRIORITY = "low"
OUTCOMES = ("met", "breached", "pending", "unmeasured")


def _outcome(has_metrics: Column, value: Column, counts: Column, age_micros: Column, target: Column) -> Column:
    return (
        F.when(~has_metrics, F.lit("unmeasured"))
        .when(counts & value.isNotNull(), F.when(value <= target, "met").otherwise("breached"))
        .when(F.col("is_resolved"), F.lit("unmeasured"))
        .when(age_micros > target.cast("bigint") * F.lit(MICROS_PER_MINUTE), F.lit("breached"))
        .otherwise(F.lit("pending"))
    )


def _actual(value: Column, counts: Column, age_minutes: Column) -> Column:
    return F.when(counts & value.isNotNull(), value.cast("bigint")).otherwise(age_minutes)


def with_targets(base: DataFrame, policy: DataFrame) -> DataFrame:
    """Attach ``reply_target`` and ``resolution_target`` to each ticket."""
    fallback = policy.filter(F.col("priority") == FALLBACK_PRIORITY)
    low_reply = fallback.select(F.max("reply_target_minutes")).scalar()
    low_resolution = fallback.select(F.max("resolution_target_minutes")).scalar()
    p = broadcast_if_small(
        policy.select(
            F.col("priority").alias("_policy_priority"),
            F.col("reply_target_minutes").alias("_reply_target"),
            F.col("resolution_target_minutes").alias("_resolution_target"),
        )
    )
    return (
        base.join(p, base["priority"] == p["_policy_priority"], "left")
        .withColumn("reply_target", F.coalesce(F.col("_reply_target"), low_reply))
        .withColumn("resolution_target", F.coalesce(F.col("_resolution_target"), low_resolution))
        .drop("_policy_priority", "_reply_target", "_resolution_target")
    )


def sla_outcomes(base: DataFrame, policy: DataFrame, as_of: Column) -> DataFrame:
    """Per ticket: targets, outcomes and actual minutes for reply and resolution."""
    t = with_targets(base, policy)
    age_micros = micros_between(F.col("created_at"), as_of)
    age_minutes = whole_minutes_between(F.col("created_at"), as_of)
    reply_counts = F.lit(True)
    resolution_counts = F.col("is_resolved")
    return t.select(
        "*",
        _outcome(F.col("has_metrics"), F.col("reply_minutes"), reply_counts, age_micros, F.col("reply_target")).alias(
            "reply_outcome"
        ),
        _outcome(
            F.col("has_metrics"),
            F.col("full_resolution_minutes"),
            resolution_counts,
            age_micros,
            F.col("resolution_target"),
        ).alias("resolution_outcome"),
        _actual(F.col("reply_minutes"), reply_counts, age_minutes).alias("reply_actual"),
        _actual(F.col("full_resolution_minutes"), resolution_counts, age_minutes).alias("resolution_actual"),
    )


def rate(met: Column, breached: Column) -> Column:
    """``met / (met + breached)``, NULL when nothing was measured."""
    return F.try_divide(met.cast("double"), (met + breached).cast("double"))
