"""The dashboards kept current from the stream of ticket records.

A dashboard is made of sums over current tickets. Each ticket adds to a few of
them, such as the tickets created in a month or an agent's replies. When a
newer version of a ticket arrives, what its old version added is taken back
and what the new one adds is put in, so a batch costs work for its own tickets
alone. The three datasets are made from the sums, which are few, and published
together with them by one write.

The order and size of batches do not matter: the newest version of a ticket
counts, the earliest arrival on ties, whichever batch brings it. A batch that
was published is skipped when the stream repeats it. Open tickets age, so a
store belongs to one reporting moment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskdata.config import ensure_utc, fresh_dir
from deskdata.functions.time import MICROS_PER_DAY, as_of_literal, micros_between, period_start
from deskdata.operators.buckets import bucket_of, log_batches, logged, read_buckets, read_version, write_buckets
from deskdata.operators.publish import new_version
from deskdata.operators.reuse import materialize
from deskdata.operators.sla import rate, sla_outcomes
from deskdata.operators.tickets import derived, narrow_versions
from deskdata.operators.versions import latest_version
from deskdata.plans.kpis import AGING_EDGES, stored_users
from deskdata.sources import landed
from deskdata.streaming.refresh import REFRESH_EVERY
from deskdata.streaming.sources import table_stream

#: Each dataset and the column that counts its tickets.
DATASETS = {"executive_overview": "created", "operations_control": "tickets", "agent_performance": "handled"}
SUMS = "view string, key string, period date, measure string, value bigint"
_AGES = (0, *AGING_EDGES)
AGE_NAMES = [f"open_{a}_{b}" for a, b in zip(_AGES[:-1], _AGES[1:], strict=True)] + [f"open_{_AGES[-1]}_plus"]


def _entry(view: str, measure: str, value: Column | int, when: Column, key: Column | None = None, period: Column | None = None) -> Column:
    fields = {"view": F.lit(view), "key": key, "period": period, "measure": F.lit(measure), "value": F.lit(value) if isinstance(value, int) else value}
    kinds = dict(part.rsplit(" ", 1) for part in SUMS.split(", "))
    return F.when(when, F.struct(*[(F.lit(None) if c is None else c).cast(kinds[n]).alias(n) for n, c in fields.items()]))


def contributions(tickets: DataFrame, policy: DataFrame, as_of: Column, sign: int) -> DataFrame:
    """What current tickets add to every sum of the dashboards; ``sign`` -1 takes it back."""
    t = sla_outcomes(derived(tickets).filter("status <> 'deleted'"), policy, as_of)
    always, resolved = F.lit(True), F.col("is_resolved")
    created, settled = period_start(F.col("created_at"), "month"), F.greatest("created_at", "resolved_at")
    agent, assigned = F.col("assignee_id").cast("string"), F.col("assignee_id").isNotNull()
    replied, full, counted = F.col("reply_minutes").isNotNull(), F.col("full_resolution_minutes"), F.col("reopens").isNotNull()
    breaches = F.array(F.col("reply_outcome"), F.col("resolution_outcome"))
    days = F.floor(micros_between(F.col("created_at"), as_of) / F.lit(MICROS_PER_DAY))
    ages = [(days >= a if a else always) & (days < b if b is not None else always) for a, b in zip(_AGES, (*_AGES[1:], None), strict=True)]
    entries = [
        _entry("month", "created", 1, always, period=created),
        _entry("month", "resolved", 1, F.col("resolved_at").isNotNull(), period=period_start(F.col("resolved_at"), "month")),
        _entry("month", "open", 1, F.col("created_at") < as_of, period=created),
        _entry("month", "open", -1, F.col("resolved_at").isNotNull() & (settled < as_of), period=period_start(settled, "month")),
        *[
            _entry("month", f"{target}_{outcome}", 1, F.col(f"{target}_outcome") == outcome, period=created)
            for target in ("reply", "resolution") for outcome in ("met", "breached")
        ],
    ]
    for view, key, when, total in (("channel", F.col("channel"), always, "tickets"), ("agent", agent, assigned, "handled")):
        entries += [
            _entry(view, total, 1, when, key),
            _entry(view, "replies", 1, when & replied, key),
            _entry(view, "reply_minutes", F.col("reply_minutes"), when & replied, key),
        ]
    channel = F.col("channel")
    entries += [
        _entry("channel", "resolutions", 1, resolved & full.isNotNull(), channel),
        _entry("channel", "resolution_minutes", full, resolved & full.isNotNull(), channel),
        _entry("channel", "breaches", F.size(F.filter(breaches, lambda o: o == "breached")), always, channel),
        *[_entry("channel", name, 1, ~resolved & age, channel) for name, age in zip(AGE_NAMES, ages, strict=True)],
        _entry("agent", "resolved", 1, assigned & resolved, agent),
        _entry("agent", "ever_resolved", 1, assigned & counted & (resolved | (F.col("reopens") > 0)), agent),
        _entry("agent", "reopened", 1, assigned & counted & (F.col("reopens") > 0), agent),
        _entry("week", "resolved", 1, assigned & F.col("resolved_at").isNotNull(), agent, period_start(F.col("resolved_at"), "week")),
    ]
    return t.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*").withColumn("value", F.col("value") * sign)


def _wide(sums: DataFrame, view: str, by: str, measures: list[str]) -> DataFrame:
    own = sums.filter(F.col("view") == view).groupBy(by)
    return own.agg(*[F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("value"))), F.lit(0)).cast("bigint").alias(m) for m in measures])


def _ratio(top: str, below: str) -> Column:
    return F.try_divide(F.col(top).cast("double"), F.col(below).cast("double"))


def datasets(sums: DataFrame, users: DataFrame, as_of: Column) -> dict[str, DataFrame]:
    """The three dashboards' tables, from the sums over all current tickets."""
    outcomes = ["reply_met", "reply_breached", "resolution_met", "resolution_breached"]
    months = _wide(sums, "month", "period", ["created", "resolved", "open", *outcomes])
    last = period_start(as_of, "month")
    first = months.filter("created > 0").agg(F.min("period").alias("first")).filter(F.col("first") <= last)
    spine = first.select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    joined = spine.join(months, F.col("month_start") == F.col("period"), "left").fillna(0)
    before = months.select(F.col("period").alias("_p"), F.col("open").alias("_o"))
    at_end = spine.join(before, F.col("_p") <= F.col("month_start"), "left").groupBy("month_start").agg(F.coalesce(F.sum("_o"), F.lit(0)).alias("open_at_end"))
    executive = joined.join(at_end, "month_start").select(
        "month_start", "created", "resolved",
        rate(F.col("reply_met"), F.col("reply_breached")).alias("reply_rate"),
        rate(F.col("resolution_met"), F.col("resolution_breached")).alias("resolution_rate"),
        "open_at_end",
    )

    channels = _wide(sums, "channel", "key", ["tickets", "replies", "reply_minutes", "resolutions", "resolution_minutes", "breaches", *AGE_NAMES])
    channels = channels.filter("tickets > 0")
    total = channels.select(F.sum("tickets").cast("double")).scalar()
    operations = channels.select(
        F.col("key").alias("channel"), "tickets", (F.col("tickets").cast("double") / total).alias("share"),
        _ratio("reply_minutes", "replies").alias("mean_reply_minutes"), _ratio("resolution_minutes", "resolutions").alias("mean_resolution_minutes"),
        "breaches", *AGE_NAMES,
    )

    agents = _wide(sums, "agent", "key", ["handled", "resolved", "replies", "reply_minutes", "ever_resolved", "reopened"]).filter("handled > 0")
    week = period_start(as_of, "week")
    weekly = sums.filter("view = 'week' and value > 0").withColumn("ago", F.datediff(week, "period") / 7).filter("ago >= 0")
    trend = weekly.groupBy("key").agg(
        F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("value"))), F.lit(0)).cast("bigint").alias("week_resolved"),
        (F.coalesce(F.sum(F.when(F.col("ago") < 4, F.col("value"))), F.lit(0)) / F.least(F.max("ago") + 1, F.lit(4))).alias("trailing_mean"),
    )
    names = users.select(F.col("id").alias("assignee_id"), "name")
    performance = agents.join(trend, "key", "left").withColumn("assignee_id", F.col("key").cast("bigint")).join(names, "assignee_id", "left").select(
        "assignee_id", "name", "handled", "resolved", _ratio("reply_minutes", "replies").alias("mean_reply_minutes"),
        _ratio("reopened", "ever_resolved").alias("reopen_rate"), F.coalesce("week_resolved", F.lit(0)).alias("week_resolved"), "trailing_mean",
    )
    return {"executive_overview": executive, "operations_control": operations, "agent_performance": performance}


def published(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """A table of the newest published batch (None before the first)."""
    version = logged(spark, target).agg(F.max_by("version", "turn")).first()[0]
    return None if version is None else spark.read.parquet(f"{target}/v={version}/{name}")


def apply_batch(batch: DataFrame, batch_id: int, target: str, users: DataFrame, policy: DataFrame, as_of: Column, buckets: int = 64) -> None:
    """Bring the store and the three datasets under ``target`` up to date with one batch of ticket records."""
    spark = batch.sparkSession
    if not logged(spark, target).filter(F.col("batch") == str(batch_id)).isEmpty():
        return
    narrow = narrow_versions(batch).drop("tags", "subject")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in narrow.schema)
    incoming = materialize(latest_version(narrow, keys=("ticket_id",)).withColumn("bucket", bucket_of("ticket_id", buckets)))
    touched = [r[0] for r in incoming.select("bucket").distinct().collect()]
    old = read_buckets(spark, target, "tickets", schema, touched)
    version = new_version()
    base = f"{target}/v={version}"
    write_buckets(latest_version(old.unionByName(incoming), keys=("ticket_id",)), target, "tickets", version)

    ids = incoming.select("ticket_id")
    new = read_version(spark, target, "tickets", schema, version).join(ids, "ticket_id", "left_semi")
    change = contributions(old.join(ids, "ticket_id", "left_semi"), policy, as_of, -1).unionByName(contributions(new, policy, as_of, 1))
    before = published(spark, target, "sums")
    sums = change if before is None else before.unionByName(change)
    sums = sums.groupBy("view", "key", "period", "measure").agg(F.sum("value").cast("bigint").alias("value")).filter("value <> 0")
    sums.coalesce(1).write.parquet(f"{base}/sums")
    for name, table in datasets(spark.read.schema(SUMS).parquet(f"{base}/sums"), users, as_of).items():
        table.coalesce(1).write.parquet(f"{base}/{name}")
    log_batches(spark, target, version, touched, {str(batch_id): {}})


def start_dashboard_refresh(
    stream: DataFrame, target: str, checkpoint: str, users: DataFrame, policy: DataFrame, as_of: datetime | str | None = None, every: str | None = REFRESH_EVERY
) -> StreamingQuery:
    """Keep the dashboards current; ``every=None`` processes what is available and stops."""
    moment = as_of_literal(as_of)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    return writer.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, target, users, policy, moment)).start()


def dashboard_refresh_stream(
    spark: SparkSession, root: str, as_of: datetime | str | None = None, max_files_per_trigger: int | None = None, work: str | None = None
) -> DataFrame:
    """Refresh the dashboards from all available records; rows and tickets of each dataset."""
    ensure_utc(spark)
    work = work or fresh_dir(spark, "dashboards")
    stream = table_stream(spark, root, "ticket_versions", max_files_per_trigger)
    users, policy = stored_users(spark, root), landed.sla_targets(spark, root)
    start_dashboard_refresh(stream, f"{work}/store", f"{work}/checkpoint", users, policy, as_of, every=None).awaitTermination()
    out = spark.createDataFrame([], "dataset string, rows bigint, tickets bigint")
    for name, tickets in DATASETS.items():
        table = published(spark, f"{work}/store", name)
        table = spark.createDataFrame([], f"{tickets} bigint") if table is None else table
        figures = table.agg(F.count("*").alias("rows"), F.coalesce(F.sum(tickets), F.lit(0)).cast("bigint").alias("tickets"))
        out = out.unionByName(figures.select(F.lit(name).alias("dataset"), "rows", "tickets"))
    return out
