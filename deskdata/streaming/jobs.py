"""Runnable streaming jobs over a landing root.

Each job streams a landed table, runs until it has processed what is
available (``availableNow``; pass a processing-time cadence to keep it
running), and returns its result read back from the sink. Checkpoints and
sinks live in a fresh folder under the shared checkpoint root unless a
``work`` folder is given, in which case a rerun resumes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskdata.config import fresh_dir
from deskdata.operators.publish import read_current
from deskdata.sources import landed
from deskdata.streaming import records
from deskdata.streaming.refresh import start_continuous_refresh, start_file_ingest
from deskdata.streaming.sources import table_stream


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or fresh_dir(spark, name)


def stream_version_dedup(
    spark: SparkSession, root: str, delay: str | None = None, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Each distinct (id, updated_at) of the record stream once."""
    w = _work(spark, "stream-dedup", work)
    s = table_stream(spark, root, "ticket_versions", max_files_per_trigger)
    q = (
        records.dedup_versions(s, delay)
        .select("id", "updated_at", "run_id", "page_no", "pos")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{w}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{w}/out")
    )
    q.awaitTermination()
    return spark.read.parquet(f"{w}/out").select("id", "updated_at")


def stream_ticket_volume_windows(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """New tickets per hour of creation from the record stream, each ticket once, late records included."""
    w = _work(spark, "stream-volume", work)
    s = table_stream(spark, root, "ticket_versions", max_files_per_trigger)
    records.write_batches(records.first_arrivals(s), f"{w}/out", f"{w}/checkpoint").awaitTermination()
    return records.hourly_new_tickets(records.read_batches(spark, f"{w}/out", records.FIRST_ARRIVAL_SCHEMA))


def stream_sla_breach_alerts(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """One alert per ticket and target, from the first record showing a recorded time over target.

    Alerts go out when the stream has caught up with what has landed, so call
    this at the pace at which they are wanted.
    """
    w = _work(spark, "stream-alerts", work)
    s = table_stream(spark, root, "ticket_versions", max_files_per_trigger)
    breaches = records.breach_rows(s, landed.sla_targets(spark, root))
    records.write_batches(breaches, f"{w}/breaches", f"{w}/checkpoint").awaitTermination()
    records.raise_alerts(spark, f"{w}/breaches", f"{w}/out")
    return records.alerts(records.read_batches(spark, f"{w}/out", records.ALERT_SCHEMA))


def stream_backlog_by_group(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Open tickets per group from each ticket's newest version in the record stream."""
    w = _work(spark, "stream-backlog", work)
    s = table_stream(spark, root, "ticket_versions", max_files_per_trigger)
    records.write_batches(records.current_versions(s), f"{w}/out", f"{w}/checkpoint").awaitTermination()
    return records.open_by_group(records.read_batches(spark, f"{w}/out", records.CURRENT_SCHEMA))


def continuous_refresh_stream(
    spark: SparkSession,
    root: str,
    every: str | None = None,
    max_files_per_trigger: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """Keep the stored ticket tables current from the record stream; the stored row per id."""
    w = _work(spark, "stream-refresh", work)
    s = table_stream(spark, root, "ticket_versions", max_files_per_trigger)
    q = start_continuous_refresh(s, f"{w}/store", f"{w}/checkpoint", every)
    if every is None:
        q.awaitTermination()
    else:
        q.processAllAvailable()
        q.stop()
    return read_current(spark, f"{w}/store", "state").select("id", "updated_at", "status", "run_id", "page_no", "pos")


def incremental_file_ingest(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Land every document of newly arrived valid ticket snapshot files exactly once."""
    w = _work(spark, "stream-ingest", work)
    s = table_stream(spark, root, "snapshot_files", max_files_per_trigger)
    start_file_ingest(s, f"{w}/store", f"{w}/checkpoint").awaitTermination()
    return records.read_batches(
        spark, f"{w}/store/landing", "file_path string, pos bigint, id bigint, updated_at timestamp"
    ).select("file_path", "pos", "id", "updated_at")


def quarantined_files(spark: SparkSession, work: str) -> DataFrame:
    """Files the ingest set aside, with the reason."""
    return spark.read.parquet(f"{work}/store/quarantine").select("file_path", "landed_at", "reason")


__all__ = [
    "stream_version_dedup",
    "stream_ticket_volume_windows",
    "stream_sla_breach_alerts",
    "stream_backlog_by_group",
    "continuous_refresh_stream",
    "incremental_file_ingest",
    "quarantined_files",
]
