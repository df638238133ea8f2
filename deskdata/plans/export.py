"""The export job: from landed API responses to per-run JSON snapshots.

For every fetch run the job audits the page chain, scans the records the
run legitimately delivered, applies the request's start-time bound, drops
repeated ``(id, updated_at)`` keys (first arrival wins), and writes the run's
snapshot with sorted keys and explicit nulls, plus a report of the columns
found and the record count. A failed ticket run writes nothing and reports
``failed``. Users are not deduplicated; a run stopped by a failed page keeps
what arrived before it.

A run's snapshot is one JSON array in page order (``functions.json``), which
``sources.snapshots.read_json_arrays`` reads back with each record's run and
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import DEFAULT_START_TIME, fresh_dir
from deskdata.functions.json import flattened_paths, write_json_arrays
from deskdata.operators.reuse import materialize
from deskdata.operators.versions import ARRIVAL, first_of_few_repeats
from deskdata.sources import landed
from deskdata.sources.pages import OK, ticket_page_scan, ticket_run_bounds, user_page_scan, user_run_bounds
from deskdata.sources.pages import page_chain_audit as audit_pages


def since_filter(df: DataFrame, start_time: int, col: str = "updated_at") -> DataFrame:
    """Records changed at or after ``start_time`` (epoch seconds)."""
    return df.filter(F.col(col) >= F.timestamp_seconds(F.lit(start_time)))


def page_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    """Verdict (complete, incomplete, failed) and counts for every fetch run's page chain."""
    return audit_pages(landed.landed_pages(spark, root))


def exported_tickets(spark: SparkSession, root: str, start_time: int = DEFAULT_START_TIME) -> DataFrame:
    """Full ticket records each non-aborted run exports: first arrival per (id, updated_at)."""
    pages = landed.landed_pages(spark, root)
    rows = since_filter(ticket_page_scan(pages, landed.ticket_versions(spark, root)), start_time)
    return first_of_few_repeats(rows, keys=("run_id", "id", "updated_at"), order=("page_no", "pos"))


def exported_users(spark: SparkSession, root: str) -> DataFrame:
    """User records each user run exports, in page order, repeats kept."""
    pages = landed.landed_pages(spark, root)
    return user_page_scan(pages, landed.user_records(spark, root), require_first_ok=True)


def exporting_runs(pages: DataFrame, entity: str) -> DataFrame:
    """The runs that yield a snapshot, if perhaps an empty one: one column, ``run_id``."""
    if entity == "tickets":
        return ticket_run_bounds(pages).filter(~F.col("aborted")).select("run_id")
    return user_run_bounds(pages).filter(F.col("first_status") == OK).select("run_id")


def export_report(records: DataFrame, runs: DataFrame, entity: str) -> DataFrame:
    """Per run of ``entity``: verdict, records kept (NULL if failed), and the columns that hold a value in any of them."""
    paths = flattened_paths(records.drop(*ARRIVAL).schema)
    found = [F.when(F.count(F.col(".".join(f"`{x}`" for x in p.split(".")))) > 0, F.lit(p)) for p in paths]
    counts = records.groupBy("run_id").agg(F.count(F.lit(1)).alias("records"), F.array_compact(F.array(*found)).alias("columns"))
    return (
        runs.filter(F.col("entity") == entity)
        .select("run_id", "verdict")
        .join(counts, "run_id", "left")
        .select(
            "run_id",
            F.lit(entity).alias("entity"),
            "verdict",
            F.when(F.col("verdict") == "failed", F.col("records")).otherwise(F.coalesce("records", F.lit(0))).alias("records"),
            F.coalesce("columns", F.array().cast("array<string>")).alias("columns"),
        )
    )


def run_export(spark: SparkSession, root: str, target: str, start_time: int = DEFAULT_START_TIME) -> dict[str, DataFrame]:
    """Run the ticket export, then the user export; write snapshots and a report.

    Writes ``tickets/run_id=*/``, ``users/run_id=*/`` and ``report/`` under
    ``target``, and returns the records of each, as exported. They are stored
    once and every output is made from that.
    """
    pages = landed.landed_pages(spark, root)
    runs = materialize(audit_pages(pages))
    kept, reports = {}, []
    for entity, records in (("tickets", exported_tickets(spark, root, start_time)), ("users", exported_users(spark, root))):
        kept[entity] = materialize(records)
        write_json_arrays(kept[entity], f"{target}/{entity}", exporting_runs(pages, entity))
        reports.append(export_report(kept[entity], runs, entity))
    reports[0].unionByName(reports[1]).write.parquet(f"{target}/report")
    return kept


def fetch_ticket_export(spark: SparkSession, root: str, start_time: int = DEFAULT_START_TIME) -> DataFrame:
    """Run the export job and return the ticket records it kept, per run.

    Columns: run_id, id, updated_at and the (page_no, pos) of the kept arrival.
    """
    kept = run_export(spark, root, fresh_dir(spark, "export"), start_time)
    return kept["tickets"].select("run_id", "id", "updated_at", "page_no", "pos")


def fetch_user_export(spark: SparkSession, root: str) -> DataFrame:
    """Run the export job and return the user records each user run kept."""
    return run_export(spark, root, fresh_dir(spark, "export"))["users"].select("run_id", "page_no", "pos", "id")


def user_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """User ids occurring more than once (or NULL) in one user run's export."""
    u = exported_users(spark, root)
    return (
        u.groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter((F.col("occurrences") > 1) | F.col("id").isNull())
    )


def ticket_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Ticket ids keeping more than one version in a run's export (a strict load would fail)."""
    t = exported_tickets(spark, root)
    return (
        t.groupBy("run_id", "id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .filter(F.col("versions") > 1)
    )
