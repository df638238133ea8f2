"""Stored duration summaries: medians and percentiles for any period and slice, without tickets.

A summary is a quantile sketch of one measure's minutes for one UTC day of
creation, priority, channel and group. Sketches merge, so a dashboard answers
any longer period or coarser slice from the stored table alone. A sketch of up
to ``size`` values is exact; beyond that it keeps a bounded sample of ranks,
whatever the number of tickets. At the default size a rank is off by about
0.2% of the tickets (99 of 100 times), far below the 1% the dashboards allow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.functions.time import period_start
from deskdata.operators.tickets import kpi_base
from deskdata.sources import landed

SUMMARY_SIZE = 2_000


def daily_summaries(tickets: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``measure, day, priority, channel, group_id, tickets, summary`` of reply and resolution minutes.

    Sketches are filled before the shuffle, so a group that holds most of the
    tickets moves no more than a small one.
    """

    def value(measure: str, minutes: Column) -> Column:
        return F.struct(F.lit(measure).alias("measure"), minutes.cast("bigint").alias("minutes"))

    values = F.array(
        value("reply", F.col("reply_minutes")),
        value("resolution", F.when(F.col("is_resolved"), F.col("full_resolution_minutes"))),
    )
    return (
        tickets.select(period_start(F.col("created_at")).alias("day"), "priority", "channel", "group_id", F.explode(values).alias("v"))
        .filter("v.minutes IS NOT NULL")
        .groupBy("v.measure", "day", "priority", "channel", "group_id")
        .agg(F.count("*").alias("tickets"), F.kll_sketch_agg_bigint("v.minutes", size).alias("summary"))
    )


def summarised(summaries: DataFrame, by: Sequence[str], percentiles: dict[str, float]) -> DataFrame:
    """Ticket counts and named percentiles per ``by``, from stored summaries.

    Filter ``summaries`` first for a period or slice. A percentile ``p`` is the
    value at rank ``ceil(p * tickets)``, within the error of the summaries.
    """
    merged = summaries.groupBy(*by).agg(F.sum("tickets").alias("tickets"), F.kll_merge_agg_bigint("summary").alias("summary"))
    values = [F.kll_sketch_get_quantile_bigint("summary", F.lit(p)).cast("double").alias(name) for name, p in percentiles.items()]
    return merged.select(*by, "tickets", *values)


def duration_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of reply and resolution minutes, per month and for all
    months (``month_start`` NULL), for all tickets and per priority, channel and group.

    Writes the daily summaries to a fresh folder and answers from them alone.
    """
    path = f"{fresh_dir(spark, 'durations')}/daily"
    daily_summaries(kpi_base(landed.ticket_versions(spark, root))).write.parquet(path)

    def cell(dimension: str, value: Column) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"))

    cells = F.array(cell("all", F.lit(None)), *[cell(d, F.col(c)) for d, c in (("priority", "priority"), ("channel", "channel"), ("group", "group_id"))])
    months = F.array(period_start(F.col("day"), "month"), F.lit(None).cast("date"))
    rows = (
        spark.read.parquet(path)
        .select("measure", "tickets", "summary", F.explode(months).alias("month_start"), cells.alias("cells"))
        .select("measure", "month_start", F.inline("cells"), "tickets", "summary")
    )
    return summarised(rows, ["measure", "month_start", "dimension", "value"], {"approx_median": 0.5, "approx_p90": 0.9})
