"""Stateful streams over the ticket record feed.

Records arrive in micro-batches of any size. Each job keeps its state in
Spark's state store, keyed by ticket (or ticket and target), and reduces
with ``min_by`` over a total order (arrival, or newest version then
arrival), so the state after any sequence of micro-batches equals the same
reduction over all records: batch boundaries cannot change the result.

Sinks are written with ``foreachBatch`` into one folder per batch id; a
replayed batch finds its folder already written and leaves it, so a restart
from the checkpoint never adds a row twice. Results are read back by re-applying the same reduction
over everything the sink holds.

Without a watermark no record is ever dropped as late, which the ticket
feed needs (late deliveries are routine); the price is state that grows
with the number of tickets, which the RocksDB state store keeps on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskdata.operators.publish import read_if_present, write_once
from deskdata.operators.tickets import OPEN_STATUSES, RESOLVED_STATUSES, normalised_priority
from deskdata.operators.sla import FALLBACK_PRIORITY

def arrival() -> Column:
    """Arrival order of a record: run, response number, position on the page."""
    return F.struct("run_id", "page_no", "pos")


def newest_first_key() -> Column:
    """Orders versions newest first, then by earliest arrival: smallest key wins."""
    return F.struct((-F.unix_micros("updated_at")).alias("v"), "run_id", "page_no", "pos")


def write_batches(stream: DataFrame, sink: str, checkpoint: str, mode: str = "update", trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream``, writing each micro-batch to ``sink/batch=<id>`` (kept on replay once complete)."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{sink}/batch={batch_id}")

    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(emit)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_batches(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    written = read_if_present(spark, sink, schema)
    return spark.createDataFrame([], schema) if written is None else written


# --------------------------------------------------------------------------- version dedup


def dedup_versions(stream: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop records whose ``(id, updated_at)`` was already delivered, across the whole stream.

    With ``delay`` a watermark on ``updated_at`` bounds the state: a key is
    remembered for ``delay`` past the newest version seen, so a repeat
    arriving later than that may pass again. Spark does not drop records
    older than the watermark here, so nothing is lost either way. Without
    ``delay`` every key is remembered and nothing is dropped for lateness.
    """
    keys = ["id", "updated_at"]
    if delay:
        return stream.withWatermark("updated_at", delay).dropDuplicatesWithinWatermark(keys)
    return stream.dropDuplicates(keys)


# --------------------------------------------------------------------------- volume windows


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Per ticket id, the creation time on its earliest-arriving record (state: one row per id)."""
    return stream.groupBy("id").agg(
        F.min(arrival()).alias("arrival"), F.min_by("created_at", arrival()).alias("created_at")
    )


FIRST_ARRIVAL_SCHEMA = "id bigint, arrival struct<run_id: string, page_no: bigint, pos: int>, created_at timestamp"


def hourly_new_tickets(first: DataFrame) -> DataFrame:
    """Tickets per one-hour UTC window of creation, each id once."""
    per_id = first.groupBy("id").agg(F.min_by("created_at", F.col("arrival")).alias("created_at"))
    w = F.window("created_at", "1 hour")
    return per_id.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("tickets")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tickets"
    )


# --------------------------------------------------------------------------- SLA alerts


def policy_lookup(policy: DataFrame, max_rows: int = 10_000):
    """Reply and resolution targets as map literals (policy is bounded reference data)."""
    rows = policy.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError("SLA policy is larger than a reference table should be")
    reply = {r["priority"]: r["reply_target_minutes"] for r in rows}
    resolution = {r["priority"]: r["resolution_target_minutes"] for r in rows}

    def as_map(d):
        return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))]) if d else F.create_map()

    return as_map(reply), as_map(resolution), reply.get(FALLBACK_PRIORITY), resolution.get(FALLBACK_PRIORITY)


def breach_rows(stream: DataFrame, policy: DataFrame) -> DataFrame:
    """One row per record and breached target, with minutes over and the record's arrival."""
    reply_map, res_map, low_reply, low_res = policy_lookup(policy)
    prio = normalised_priority(F.col("priority"))
    key = F.coalesce(prio, F.lit(FALLBACK_PRIORITY))
    reply_target = F.coalesce(F.element_at(reply_map, key), F.lit(low_reply))
    res_target = F.coalesce(F.element_at(res_map, key), F.lit(low_res))
    reply = F.col("metric_set.reply_time_in_minutes.calendar")
    full = F.col("metric_set.full_resolution_time_in_minutes.calendar")
    resolved = F.col("status").isin(*RESOLVED_STATUSES)
    rows = stream.select(
        F.col("id").alias("ticket_id"),
        prio.alias("priority"),
        arrival().alias("arrival"),
        F.explode(
            F.array(
                F.struct(F.lit("reply").alias("target"), F.when(reply > reply_target, (reply - reply_target).cast("bigint")).alias("over")),
                F.struct(
                    F.lit("resolution").alias("target"),
                    F.when(resolved & (full > res_target), (full - res_target).cast("bigint")).alias("over"),
                ),
            )
        ).alias("b"),
    )
    return rows.filter(F.col("b.over").isNotNull()).select(
        "ticket_id", F.col("b.target").alias("target"), "priority", F.col("b.over").alias("minutes_over"), "arrival"
    )


def first_breaches(breaches: DataFrame) -> DataFrame:
    """Each (ticket, target) once, as its earliest-arriving breach shows it."""
    return breaches.groupBy("ticket_id", "target").agg(
        F.min("arrival").alias("arrival"), F.min_by(F.struct("priority", "minutes_over"), F.col("arrival")).alias("first")
    )


BREACH_SCHEMA = (
    "ticket_id bigint, target string, priority string, minutes_over bigint, "
    "arrival struct<run_id: string, page_no: bigint, pos: int>"
)
ALERT_SCHEMA = (
    "ticket_id bigint, target string, arrival struct<run_id: string, page_no: bigint, pos: int>, "
    "first struct<priority: string, minutes_over: bigint>"
)


def raise_alerts(spark: SparkSession, found: str, sink: str) -> None:
    """Write an alert for every breach under ``found`` whose ticket and target have none in ``sink`` yet.

    Files may land in another order than their records arrived in, and an
    alert that went out is not taken back. So breaches of all batches since
    the last alerts are looked at together, once the stream has caught up.
    The alerts take the number of the newest batch; doing it again for the
    same batches adds nothing.
    """
    breaches = read_batches(spark, found, f"{BREACH_SCHEMA}, batch bigint")
    raised = read_batches(spark, sink, f"{ALERT_SCHEMA}, batch bigint")
    newest = breaches.agg(F.max("batch")).first()[0]
    done = raised.agg(F.max("batch")).first()[0]
    if newest is None or done == newest:
        return
    fresh = breaches if done is None else breaches.filter(F.col("batch") > done)
    write_once(first_breaches(fresh).join(raised, ["ticket_id", "target"], "left_anti"), f"{sink}/batch={newest}")


def alerts(emitted: DataFrame) -> DataFrame:
    return emitted.select(
        "ticket_id",
        "target",
        F.col("first.priority").alias("priority"),
        F.col("first.minutes_over").alias("minutes_over"),
        F.col("arrival.run_id").alias("run_id"),
    )


# --------------------------------------------------------------------------- backlog by group


def current_versions(stream: DataFrame) -> DataFrame:
    """Per ticket id, the newest version (earliest arrival on ties); late older records change nothing."""
    return stream.groupBy("id").agg(
        F.min(newest_first_key()).alias("key"),
        F.min_by(F.struct("status", "group_id"), newest_first_key()).alias("current"),
    )


CURRENT_SCHEMA = (
    "id bigint, key struct<v: bigint, run_id: string, page_no: bigint, pos: int>, "
    "current struct<status: string, group_id: bigint>"
)


def open_by_group(emitted: DataFrame) -> DataFrame:
    per_id = emitted.groupBy("id").agg(F.min_by(F.col("current"), F.col("key")).alias("c"))
    return (
        per_id.filter(F.col("c.status").isin(*OPEN_STATUSES))
        .groupBy(F.col("c.group_id").alias("group_id"))
        .agg(F.count(F.lit(1)).alias("open_tickets"))
    )
