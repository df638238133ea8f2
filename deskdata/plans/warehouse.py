"""The warehouse: five tables rebuilt from the landed feed, checked and published.

*Feed rows* are the ticket records of non-aborted runs on pages up to each
run's first terminal page. The stored ticket per id is its feed row with the
latest ``updated_at`` (earliest ``run_id, page_no, pos`` on ties); the
stored user per id likewise over the user runs' pages before their first
failed response and through their first page with ``has_more`` false.

``full_refresh`` deduplicates once and writes that result as the version's
``state`` table, projects the five tables from it, checks keys, writes all
five into the same new version, reconciles counts against the source, and
publishes the version only when every check passes. Any failure leaves
the previously published tables current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.operators import shred
from deskdata.operators.publish import (
    CheckFailed,
    new_version,
    publish,
    read_current,
    require_unique_keys_all,
    write_version,
)
from deskdata.operators.versions import latest_version
from deskdata.schemas import WAREHOUSE_TABLES
from deskdata.sources import landed
from deskdata.sources.pages import ticket_page_scan, user_page_scan


def feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ticket records of non-aborted runs on pages up to each run's first terminal page."""
    return ticket_page_scan(landed.landed_pages(spark, root), landed.ticket_versions(spark, root))


def user_rows(spark: SparkSession, root: str) -> DataFrame:
    """User records of each run's pages before its first failed response, through has_more false."""
    return user_page_scan(landed.landed_pages(spark, root), landed.user_records(spark, root), require_first_ok=False)


def stored_tickets(spark: SparkSession, root: str) -> DataFrame:
    """The stored ticket per id: newest feed row, earliest arrival on ties."""
    return latest_version(feed_rows(spark, root))


def stored_users(spark: SparkSession, root: str) -> DataFrame:
    """The stored user per id: newest user row, earliest arrival on ties."""
    return latest_version(user_rows(spark, root))


def tickets_table(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per stored ticket, deleted included."""
    return shred.shred_tickets(stored_tickets(spark, root))


def ticket_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """27 metric columns per stored ticket (all NULL without a metric set)."""
    return shred.shred_ticket_metrics(stored_tickets(spark, root))


def tags_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag entry of every stored ticket, repeats kept."""
    return shred.explode_tags(stored_tickets(spark, root))


def via_table(spark: SparkSession, root: str) -> DataFrame:
    """Channel, sender and recipient of each stored ticket."""
    return shred.shred_via(stored_tickets(spark, root))


def users_table(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per stored user."""
    return shred.shred_users(stored_users(spark, root))


# --------------------------------------------------------------------------- checks


def reconcile(
    spark: SparkSession,
    source_tickets: DataFrame,
    source_users: DataFrame,
    stored: DataFrame,
    tables: dict[str, DataFrame],
    previous: DataFrame | None = None,
) -> DataFrame:
    """Compare written tables with what their source implies; one row per check.

    Row counts must equal the distinct ids of the source (tickets, metrics,
    via, users) or the summed tag list sizes (tags); child rows whose
    non-NULL ticket id is not a stored ticket are orphans and must be 0.
    ``change`` is the difference to ``previous`` (an earlier result). Each
    figure is one aggregate or anti-join; only the numbers reach the driver.
    """
    size = F.when(F.col("tags").isNotNull(), F.size("tags"))
    expect = (
        source_tickets.select(F.lit("tickets").alias("k"), F.col("id"), F.lit(None).cast("int").alias("s"))
        .unionByName(source_users.select(F.lit("users").alias("k"), F.col("id"), F.lit(None).cast("int").alias("s")))
        .unionByName(stored.select(F.lit("tags").alias("k"), F.lit(None).cast("bigint").alias("id"), size.alias("s")))
        .groupBy("k")
        .agg(F.count_distinct("id").alias("ids"), F.coalesce(F.sum("s"), F.lit(0)).alias("sizes"))
        .collect()
    )
    got = {r["k"]: r for r in expect}
    distinct_tickets = got["tickets"]["ids"] if "tickets" in got else 0
    distinct_users = got["users"]["ids"] if "users" in got else 0
    tag_entries = got["tags"]["sizes"] if "tags" in got else 0
    ticket_ids = tables["tickets"].select(F.col("id").alias("_tid"))

    def orphan_rows(name: str) -> DataFrame:
        child = tables[name].filter(F.col("ticket_id").isNotNull())
        return child.join(ticket_ids, child["ticket_id"] == ticket_ids["_tid"], "left_anti").select(
            F.lit(f"orphan:{name}").alias("k")
        )

    parts = [tables[n].select(F.lit(f"rows:{n}").alias("k")) for n in WAREHOUSE_TABLES]
    parts += [orphan_rows(n) for n in ("ticket_metrics", "tags", "via")]
    counted = {
        r["k"]: r["n"]
        for r in reduce(DataFrame.unionByName, parts).groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = {n: counted.get(f"rows:{n}", 0) for n in WAREHOUSE_TABLES}

    def orphans(name: str) -> int:
        return counted.get(f"orphan:{name}", 0)

    checks = [
        ("tickets_rows", distinct_tickets, rows["tickets"]),
        ("ticket_metrics_rows", distinct_tickets, rows["ticket_metrics"]),
        ("via_rows", distinct_tickets, rows["via"]),
        ("tags_rows", tag_entries, rows["tags"]),
        ("users_rows", distinct_users, rows["users"]),
        ("orphan_metrics", 0, orphans("ticket_metrics")),
        ("orphan_tags", 0, orphans("tags")),
        ("orphan_via", 0, orphans("via")),
    ]
    out = spark.createDataFrame(
        [(n, int(e), int(a)) for n, e, a in checks], "check string, expected bigint, actual bigint"
    ).withColumn("ok", F.col("expected") == F.col("actual"))
    if previous is None:
        return out.withColumn("change", F.lit(None).cast("bigint"))
    prev = previous.select(F.col("check").alias("_pc"), F.col("actual").alias("_pa"))
    return (
        out.join(prev, out["check"] == prev["_pc"], "left")
        .withColumn("change", (F.col("actual") - F.col("_pa")).cast("bigint"))
        .drop("_pc", "_pa")
    )


# --------------------------------------------------------------------------- refresh


def full_refresh(
    spark: SparkSession,
    root: str,
    target: str,
    previous: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rebuild, check and publish the five tables; return (rows per table, checks).

    The deduplicated feed is written once as ``state`` inside the new version
    and the five tables are projected from that written table: the lineage
    is cut there, so a lost executor never repeats the deduplication shuffle,
    and each projection reads only its own columns.
    """
    source = feed_rows(spark, root)
    users_src = user_rows(spark, root)
    version = new_version()
    base = write_version({"state": latest_version(source)}, target, version)
    stored = spark.read.parquet(f"{base}/state")
    users = latest_version(users_src)
    tables = {
        "tickets": shred.shred_tickets(stored),
        "ticket_metrics": shred.shred_ticket_metrics(stored),
        "tags": shred.explode_tags(stored),
        "via": shred.shred_via(stored),
        "users": shred.shred_users(users),
    }
    require_unique_keys_all({"tickets": (tables["tickets"], "id"), "via": (tables["via"], "ticket_id"), "users": (tables["users"], "id")})
    write_version(tables, target, version)
    written = {n: spark.read.parquet(f"{base}/{n}") for n in WAREHOUSE_TABLES}
    checks = reconcile(spark, source, users_src, stored, written, previous)
    results = checks.collect()
    checks.write.mode("append").parquet(f"{target}/_audit_checks")
    failed = [r["check"] for r in results if not r["ok"]]
    if failed:
        raise CheckFailed(f"reconciliation failed: {failed}")
    actual = {r["check"].removesuffix("_rows"): r["actual"] for r in results if r["check"].endswith("_rows")}
    counts = publish(spark, target, base, WAREHOUSE_TABLES, actual)
    return counts, checks


def full_refresh_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all five warehouse tables from the landed feed; rows written per table."""
    counts, _ = full_refresh(spark, root, fresh_dir(spark, "warehouse"))
    return counts


def reconcile_counts(spark: SparkSession, root: str, previous: DataFrame | None = None) -> DataFrame:
    """Run a full refresh and return its reconciliation checks."""
    _, checks = full_refresh(spark, root, fresh_dir(spark, "warehouse"), previous)
    return checks


def published_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the current published version under ``target``."""
    return read_current(spark, target, name)
