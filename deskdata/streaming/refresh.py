"""Streams that maintain stored tables: the continuous ticket refresh and the
snapshot-file ingest.

Both use ``foreachBatch`` with a checkpoint. A micro-batch is applied at
most once: its id is recorded in the audit (refresh) or in the per-batch
output folder (ingest) in the same step that publishes its result, and a
replayed batch id is skipped or keeps the output its first attempt committed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskdata.functions.json import first_char, json_document_count
from deskdata.operators import shred
from deskdata.operators.publish import publish, read_current, read_if_present, write_once, write_version
from deskdata.operators.versions import ARRIVAL, latest_version
from deskdata.plans.warehouse import reconcile
from deskdata.sources.snapshots import parse_tickets, snapshot_documents

REFRESH_EVERY = "45 minutes"


def _applied_batches(spark: SparkSession, target: str) -> set[int]:
    audit = read_if_present(spark, f"{target}/_audit")
    return set() if audit is None else {r[0] for r in audit.select("batch_id").distinct().collect()}


def apply_record_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Merge one micro-batch of ticket records into the stored tables under ``target``.

    Per id the newest version wins, earliest arrival on ties, comparing the
    stored row and the batch's rows alike, so a late older record or a
    repeated one changes nothing and the order of batches does not matter.
    """
    if batch_id in _applied_batches(spark, target):
        return
    try:
        stored = read_current(spark, target, "state")
    except FileNotFoundError:
        stored = None
    incoming = latest_version(batch)
    merged_input = incoming if stored is None else stored.unionByName(incoming)
    state = latest_version(merged_input, order=ARRIVAL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {
            "state": state,
            "tickets": shred.shred_tickets(state),
            "ticket_metrics": shred.shred_ticket_metrics(state),
            "via": shred.shred_via(state),
            "tags": shred.explode_tags(state),
        }
        base = write_version(tables, target)
        written = {n: spark.read.parquet(f"{base}/{n}") for n in tables}
        empty_users = written["state"].limit(0)
        checks = reconcile(spark, written["state"], empty_users, written["state"], {**written, "users": empty_users})
        results = checks.collect()
        bad = [r["check"] for r in results if not r["ok"]]
        if bad:
            raise RuntimeError(f"batch {batch_id} failed reconciliation: {bad}")
        actual = {r["check"].removesuffix("_rows"): r["actual"] for r in results if r["check"].endswith("_rows")}
        counts = publish(spark, target, base, list(tables), {"state": actual["tickets"], **actual})
        audit = counts.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "table_name", "rows", F.lit("applied").alias("outcome")
        )
        audit.write.mode("append").parquet(f"{target}/_audit")
    finally:
        state.unpersist()


def start_continuous_refresh(
    stream: DataFrame, target: str, checkpoint: str, every: str | None = REFRESH_EVERY
) -> StreamingQuery:
    """Keep the stored ticket tables current; ``every=None`` processes what is available and stops."""
    spark = stream.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: apply_record_batch(spark, df, bid, target))
        .trigger(**trigger)
        .start()
    )


# --------------------------------------------------------------------------- snapshot file ingest


def quarantine_reason(content) -> F.Column:
    return (
        F.when(first_char(content) == "", F.lit("empty file"))
        .when(~first_char(content).isin("[", "{"), F.lit("not a JSON array or object"))
        .otherwise(F.lit("malformed or truncated JSON"))
    )


def ingest_file_batch(spark: SparkSession, files: DataFrame, batch_id: int, target: str) -> None:
    """Land one micro-batch of snapshot files: documents to the landing table, bad files to quarantine.

    A file already landed by an earlier batch is ignored, so no file
    contributes twice even if it is delivered again.
    """
    tickets = files.filter(F.col("entity") == "tickets")
    ingested = read_if_present(spark, f"{target}/ingested", "file_path string, batch_id int, batch int")
    if ingested is not None:
        seen = ingested.filter(F.col("batch") != batch_id).select("file_path")
        tickets = tickets.join(seen, "file_path", "left_anti")
    tickets = tickets.withColumn("_n", json_document_count(F.col("content"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = tickets.filter(F.col("_n").isNull()).select(
            "file_path", "landed_at", quarantine_reason(F.col("content")).alias("reason"), F.lit(batch_id).alias("batch_id")
        )
        write_once(bad, f"{target}/quarantine/batch={batch_id}")
        docs = snapshot_documents(tickets.filter(F.col("_n").isNotNull()).drop("_n"))
        rows = parse_tickets(docs, on_error="null").select("file_path", "pos", "id", "updated_at")
        write_once(rows, f"{target}/landing/batch={batch_id}")
        write_once(tickets.select("file_path", F.lit(batch_id).alias("batch_id")), f"{target}/ingested/batch={batch_id}")
    finally:
        tickets.unpersist()


def start_file_ingest(stream: DataFrame, target: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Ingest landed snapshot files as they arrive, each exactly once across restarts."""
    spark = stream.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: ingest_file_batch(spark, df, bid, target))
        .trigger(**trigger)
        .start()
    )
