"""Patterns across tickets: repeat contacts, likely duplicates, follow-up chains
and clusters of related work.

Per-requester sequences use ``with_previous``, which splits each requester
by creation day, so the automated requester that sends a tenth of all
tickets does not end up sorted by a single task. Links between tickets are
resolved by the iterative graph operators.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskdata.config import shared_root
from deskdata.functions.time import micros_between
from deskdata.operators.graph import chase_roots, connected_components
from deskdata.operators.ordered import with_previous
from deskdata.operators.tickets import kpi_base, ticket_state
from deskdata.sources import landed

REPEAT_WINDOW_HOURS = 168
DUPLICATE_WINDOW_HOURS = 24


def _base(spark: SparkSession, root: str) -> DataFrame:
    return kpi_base(landed.ticket_versions(spark, root))


def repeat_contacts(spark: SparkSession, root: str, window_hours: int = REPEAT_WINDOW_HOURS) -> DataFrame:
    """Per requester with two or more tickets: tickets, and those within a week of the previous one."""
    base = _base(spark, root).select("requester_id", "ticket_id", "created_at")
    seq = with_previous(
        base, ["requester_id"], ["created_at", "ticket_id"], F.to_date("created_at"), ["created_at"]
    )
    gap = micros_between(F.col("prev_created_at"), F.col("created_at"))
    repeat = F.col("prev_created_at").isNotNull() & (gap <= F.lit(window_hours * 3_600_000_000))
    agg = seq.groupBy("requester_id").agg(F.count(F.lit(1)).alias("tickets"), F.count_if(repeat).alias("repeats"))
    return agg.filter(F.col("tickets") >= 2).select(
        "requester_id", "tickets", "repeats", (F.col("repeats") / F.col("tickets")).alias("rate")
    )


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x))


def with_normalised_subject(df: DataFrame, col: str = "subject", out: str = "norm_subject") -> DataFrame:
    """Add the normalised subject; only non-ASCII subjects take the Python NFC step."""
    collapsed = df.withColumn("_s", F.trim(F.regexp_replace(F.col(col), r"\s+", " ")))
    non_ascii = F.coalesce(F.col("_s").rlike(r"[^\x00-\x7F]"), F.lit(False))
    plain = collapsed.filter(~non_ascii).withColumn(out, F.lower("_s"))
    other = collapsed.filter(non_ascii).withColumn(out, F.lower(_nfc(F.col("_s"))))
    return plain.unionByName(other).drop("_s")


def duplicate_ticket_candidates(
    spark: SparkSession, root: str, window_hours: int = DUPLICATE_WINDOW_HOURS
) -> DataFrame:
    """Tickets repeating an earlier ticket of the same requester and subject within a day."""
    base = with_normalised_subject(_base(spark, root).select("requester_id", "ticket_id", "created_at", "subject"))
    base = base.filter(F.col("norm_subject").isNotNull() & (F.col("norm_subject") != ""))
    seq = with_previous(
        base,
        ["requester_id", "norm_subject"],
        ["created_at", "ticket_id"],
        F.to_date("created_at"),
        ["ticket_id", "created_at"],
    )
    gap = micros_between(F.col("prev_created_at"), F.col("created_at"))
    return seq.filter(F.col("prev_ticket_id").isNotNull() & (gap <= F.lit(window_hours * 3_600_000_000))).select(
        "ticket_id",
        F.col("prev_ticket_id").alias("duplicate_of"),
        "requester_id",
        F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )


def recurring_issues(spark: SparkSession, root: str) -> DataFrame:
    """Subjects that came back in two or more tickets, with their cost and how many lack a problem ticket.

    An issue is the subject's words in order, lower-cased, without punctuation
    and without words that hold a number (order numbers, host names).
    """
    base = _base(spark, root).withColumn("_words", F.split(F.lower(_nfc(F.col("subject"))), r"[^\p{L}\p{M}\p{N}]+"))
    words = F.filter("_words", lambda w: (w != "") & ~w.rlike(r"\p{N}"))
    issues = base.withColumn("issue", F.array_join(words, " ")).filter("issue <> ''")
    minutes = F.when(F.col("is_resolved"), F.col("full_resolution_minutes"))
    found = issues.groupBy("issue").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("requester_id").alias("requesters"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.count_if(~F.col("is_resolved")).alias("open_tickets"),
        F.count_if(F.col("problem_id").isNull()).alias("unlinked"),
        F.coalesce(F.sum(minutes), F.lit(0)).cast("bigint").alias("resolution_minutes"),
    )
    return found.filter("tickets >= 2")


def _current_links(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    state = ticket_state(landed.ticket_versions(spark, root)).select(
        "ticket_id", "via_rel", "source_ticket_id", "problem_id"
    )
    ids = state.select(F.col("ticket_id").alias("_id"))
    return state, ids


def followup_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each follow-up ticket with the original ticket of its chain and the links followed."""
    shared_root(spark)
    state, ids = _current_links(spark, root)
    links = (
        state.filter((F.col("via_rel") == "follow_up") & (F.col("source_ticket_id") != F.col("ticket_id")))
        .join(ids, F.col("source_ticket_id") == F.col("_id"), "left_semi")
        .select(F.col("ticket_id").alias("node"), F.col("source_ticket_id").alias("parent"))
    )
    return chase_roots(links).select(
        F.col("node").alias("ticket_id"), F.col("root").alias("root_id"), "depth"
    )


def incident_problem_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Tickets connected by problem or follow-up links, grouped into components of two or more."""
    shared_root(spark)
    state, ids = _current_links(spark, root)
    problem = state.select(F.col("ticket_id").alias("src"), F.col("problem_id").alias("dst"))
    follow = state.filter(F.col("via_rel") == "follow_up").select(
        F.col("ticket_id").alias("src"), F.col("source_ticket_id").alias("dst")
    )
    edges = (
        problem.unionByName(follow)
        .filter(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
        .join(ids, F.col("dst") == F.col("_id"), "left_semi")
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("ticket_id"), F.col("component").alias("component_id"), "component_size"
    )
