"""Incremental refresh: apply each fetch run to the stored tables as one batch.

Runs are applied in ``run_id`` order (run ids sort by run start). A ticket
run with any response other than 200 or 429 is skipped; otherwise its feed
rows (pages up to its first terminal page) form the batch, reduced to the
newest row per id (earliest page and position on ties) and upserted into
the stored tickets, so a repeated or late delivery never rolls a ticket
back. Metrics, via and tag rows are projections of the stored ticket, so a
changed ticket's child rows are replaced with its new version's and removed
tags disappear.

Each run is a version of its own that holds only the tickets it inserted or
replaced, with the rows made of them; a ticket's rows count in the newest
version that has it. What a run writes is therefore bounded by its own changes,
not by the store, and all pending runs are worked out in one pass over their
records. One small write per run then makes its version count and records its
figures (rows inserted, replaced, and after it). So a job that breaks off leaves
either nothing of a run or all of it, and a restarted one skips what was
recorded. Rows carry the bucket their ticket falls into, so a batch reads only
the buckets its own tickets touch.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.operators import shred
from deskdata.operators.buckets import NO_BUCKET, bucket_of, log_batches, log_versions, logged
from deskdata.operators.publish import new_version, read_if_present
from deskdata.operators.reuse import materialize
from deskdata.operators.upsert import upsert_in_turn
from deskdata.operators.versions import latest_version
from deskdata.schemas import LANDED
from deskdata.sources import landed
from deskdata.sources.pages import ticket_page_scan, ticket_run_bounds, user_page_scan

Project = Callable[..., DataFrame]

#: The tables made of stored tickets and users, each by its projection of the stored records.
TICKET_TABLES: dict[str, Project] = {
    "tickets": shred.shred_tickets,
    "ticket_metrics": shred.shred_ticket_metrics,
    "via": shred.shred_via,
    "tags": shred.explode_tags,
}
USER_TABLES: dict[str, Project] = {"users": shred.shred_users}
STATES = {"tickets": LANDED["ticket_versions"], "users": LANDED["user_records"]}
#: What stored rows carry besides their own columns: whose they are, and in which version.
PLACE = "record bigint, bucket int, v string"
#: Buckets of a new store; enough that one of them is a small share of what a large store holds.
BUCKETS = 16


def _tag_rows(records: DataFrame) -> Column:
    return F.size(F.coalesce("tags", F.array().cast("array<string>"))) if "tags" in records.columns else F.lit(0)


def _written(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    """The rows of every recorded version, with the ``turn`` in which it was applied."""
    rows = read_if_present(spark, f"{target}/{name}", f"{schema}, {PLACE}")
    if rows is None:
        rows = spark.createDataFrame([], f"{schema}, {PLACE}")
    turns = logged(spark, target).filter(F.col("bucket") == NO_BUCKET).select(F.col("version").alias("v"), "turn")
    return rows.join(F.broadcast(turns), "v")


def _current(spark: SparkSession, target: str, entity: str, buckets: list[int] | None = None) -> DataFrame:
    rows = _written(spark, target, "state", STATES[entity])
    if buckets is not None:
        rows = rows.filter(F.col("bucket").isin(buckets))
    return latest_version(rows, version="turn", order=("run_id", "page_no", "pos"))


def stored_state(spark: SparkSession, target: str, entity: str = "tickets") -> DataFrame:
    """The stored record of every ticket or user, with its arrival."""
    return _current(spark, target, entity).drop("record", "bucket", "v", "turn")


def stored_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table as the last applied run left it."""
    entity = "users" if name in USER_TABLES else "tickets"
    project = (USER_TABLES | TICKET_TABLES)[name]
    schema = project(spark.createDataFrame([], STATES[entity])).schema
    rows = _written(spark, target, name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    return rows.join(_current(spark, target, entity).select("record", "v"), ["record", "v"], "left_semi").select(schema.names)


def audit(spark: SparkSession, target: str) -> DataFrame:
    """One row per applied or skipped run and table: rows inserted, replaced, and after the run."""
    runs = logged(spark, target).filter(F.col("figures").isNotNull())
    names = F.map_keys(F.map_filter("figures", lambda name, _: name.startswith("rows:")))
    rows = runs.select("turn", F.col("batch").alias("run_id"), "figures", F.explode(names).alias("_name"))
    return rows.select(
        "run_id", F.substring("_name", 6, 100).alias("table_name"),
        F.when(F.col("figures")["skipped"] == 1, "skipped").otherwise("applied").alias("outcome"),
        F.col("figures")["inserted"].alias("inserted"), F.col("figures")["replaced"].alias("replaced"),
        F.col("figures")[F.col("_name")].alias("rows_after"),
    )


def _rows_after(spark: SparkSession, target: str, tables) -> dict[str, int]:
    """Rows per table after the last recorded run."""
    last = logged(spark, target).filter(F.col("figures").isNotNull()).agg(F.max_by("figures", "turn")).first()[0] or {}
    return {f"rows:{name}": last.get(f"rows:{name}", 0) for name in tables}


def _figures(before: dict[str, int], inserted: int = 0, replaced: int = 0, tags: int = 0, skipped: bool = False) -> dict[str, int]:
    after = {name: rows + (tags if name == "rows:tags" else inserted) for name, rows in before.items()}
    return {"inserted": inserted, "replaced": replaced, "skipped": int(skipped), **after}


def _write_versions(changes: DataFrame, target: str, entity: str, prefix: str) -> None:
    """Write the changed records by version (column ``v``, starting with ``prefix``), and every table from what was written."""
    changes.repartitionByRange("v", "bucket").write.mode("append").partitionBy("v").parquet(f"{target}/state")
    written = changes.sparkSession.read.schema(f"{STATES[entity]}, {PLACE}").parquet(f"{target}/state").filter(F.col("v").startswith(prefix))
    tables = TICKET_TABLES if entity == "tickets" else USER_TABLES

    def write(name: str) -> None:
        tables[name](written, keep=("record", "bucket", "v")).write.mode("append").partitionBy("v").parquet(f"{target}/{name}")

    with ThreadPool(len(tables)) as pool:  # the tables do not depend on each other
        pool.map(inheritable_thread_target(changes.sparkSession)(write), tables)


def apply_runs(
    spark: SparkSession, target: str, runs: list[tuple[str, bool]], rows: DataFrame, entity: str = "tickets", buckets: int = BUCKETS, at_once: bool = False
) -> None:
    """Upsert runs, given in order with whether each is skipped, into the store under ``target``.

    ``rows`` has the records of all runs. ``at_once`` records all runs in one
    write, so that either all of them count or none.
    """
    done = {r[0] for r in logged(spark, target).select("batch").distinct().collect()}
    pending = [(run, skipped) for run, skipped in runs if run not in done]
    if not pending:
        return
    prefix = new_version()
    versions = {run: f"{prefix}-{i}" for i, (run, _) in enumerate(pending)}
    applied = spark.createDataFrame([(run, versions[run]) for run, skipped in pending if not skipped], "run_id string, v string")
    newest = latest_version(rows.join(F.broadcast(applied), "run_id"), keys=("id", "run_id"), order=("page_no", "pos"))
    batches = materialize(newest.withColumns({"record": F.col("id").cast("bigint"), "bucket": bucket_of("id", buckets)}))
    touched = {r["v"]: r["buckets"] for r in batches.groupBy("v").agg(F.collect_set("bucket").alias("buckets")).collect()}
    stored = _current(spark, target, entity, sorted({b for own in touched.values() for b in own}))
    stored, batches = (df.withColumn("_tags", _tag_rows(df)) for df in (stored, batches))
    changes = materialize(upsert_in_turn(stored, batches, turn=("run_id", "page_no", "pos"), measure="_tags"))
    _write_versions(changes.drop("_action", "_grown", "_tags"), target, entity, prefix)
    counts = changes.groupBy("v").agg(
        F.count_if(F.col("_action") == "inserted"), F.count_if(F.col("_action") == "replaced"), F.sum("_grown")
    )
    by_version = {v: figures for v, *figures in counts.collect()}

    after = _rows_after(spark, target, TICKET_TABLES if entity == "tickets" else USER_TABLES)
    log = []
    for run, skipped in pending:
        figures = _figures(after, *by_version.get(versions[run], (0, 0, 0)), skipped=skipped)
        after = {name: figures[name] for name in after}
        log.append((versions[run], touched.get(versions[run], []), {run: figures}))
    if at_once:
        log_versions(spark, target, log)
    else:
        for version in log:
            log_batches(spark, target, *version)


def apply_ticket_runs(spark: SparkSession, root: str, target: str, buckets: int = BUCKETS, at_once: bool = False) -> str:
    """Apply every not-yet-applied ticket run under ``target``; returns ``target``."""
    pages = landed.landed_pages(spark, root)
    runs = ticket_run_bounds(pages).select("run_id", "aborted").orderBy("run_id").collect()
    rows = ticket_page_scan(pages, landed.ticket_versions(spark, root))
    apply_runs(spark, target, [(r["run_id"], r["aborted"]) for r in runs], rows, "tickets", buckets, at_once)
    return target


def catch_up_ticket_runs(spark: SparkSession, root: str, target: str, buckets: int = BUCKETS) -> str:
    """Apply every not-yet-applied ticket run, and make all of them count at once.

    Used to work off a backlog of runs (a first load, an outage), where one
    write per run would take longest.
    """
    return apply_ticket_runs(spark, root, target, buckets, at_once=True)


def apply_user_runs(spark: SparkSession, root: str, target: str, buckets: int = BUCKETS, at_once: bool = False) -> str:
    """Apply every not-yet-applied user run under ``target``; returns ``target``."""
    pages = landed.landed_pages(spark, root)
    runs = pages.filter(F.col("entity") == "users").select("run_id").distinct().orderBy("run_id").collect()
    rows = user_page_scan(pages, landed.user_records(spark, root), require_first_ok=False)
    apply_runs(spark, target, [(r["run_id"], False) for r in runs], rows, "users", buckets, at_once)
    return target


def incremental_upsert_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Apply every ticket run in order into a fresh store; the stored ticket per id after the last."""
    target = catch_up_ticket_runs(spark, root, fresh_dir(spark, "tickets-incremental"))
    return stored_state(spark, target).select("id", "updated_at", "status", "run_id", "page_no", "pos")


def incremental_upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """Apply every user run in order into a fresh store; the stored user per id after the last."""
    target = apply_user_runs(spark, root, fresh_dir(spark, "users-incremental"), at_once=True)
    return stored_state(spark, target, "users").select("id", "updated_at", "active", "role", "run_id", "page_no", "pos")


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The append-only audit log of applying every ticket run: rows after each run per table."""
    target = catch_up_ticket_runs(spark, root, fresh_dir(spark, "tickets-incremental"))
    return audit(spark, target).select("run_id", "table_name", "outcome", "rows_after")
