"""Landed API responses: auditing page chains and scanning the records on them.

The fetch job pages through two endpoints. Tickets follow ``next_page``
until a response says ``end_of_stream``; users follow a cursor while
``meta.has_more``. A landing table keeps one row per response (retries and
throttles included) and the records of each response in a records table
keyed by ``(run_id, page_no, pos)``.

Everything that decides which records count is per run: whether the run
failed, where its chain ends. Those per-run facts come from partial
aggregates over the (small) response table and are broadcast to the record
scan after a size check, so record rows are never shuffled to be filtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskdata.operators.joins import broadcast_if_small
from deskdata.operators.ordered import with_previous

OK, THROTTLED = 200, 429

# Pages per bucket when ordering a run's responses (see operators.ordered).
PAGE_BLOCK = 4096


def _terminal(entity: Column) -> Column:
    """A response that ends its chain: end_of_stream for tickets, has_more false for users."""
    return (F.col("status") == OK) & F.when(
        entity == "tickets", F.coalesce(F.col("end_of_stream"), F.lit(False))
    ).otherwise(F.col("has_more") == F.lit(False))


def _is_failure(status: Column) -> Column:
    return ~status.isin(OK, THROTTLED)


def page_chain_audit(pages: DataFrame) -> DataFrame:
    """Per run and entity: responses, throttles, retry seconds, cursor breaks, records, verdict.

    ``failed`` when any response has a status other than 200 and 429;
    otherwise ``incomplete`` when a 200 page does not continue the previous
    one's cursor or no terminal page exists; otherwise ``complete``.
    """
    keys = ["run_id", "entity"]
    p = pages.withColumn("_terminal", _terminal(F.col("entity")))
    totals = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") == THROTTLED).alias("throttles"),
        F.sum(F.when(F.col("status") == THROTTLED, F.coalesce(F.col("retry_after"), F.lit(0)))).alias("_retry"),
        F.max(F.col("_terminal")).alias("has_terminal"),
        F.min(F.when(F.col("_terminal"), F.col("page_no"))).alias("_end_page"),
        F.max(_is_failure(F.col("status"))).alias("_failed"),
    )
    ok = p.filter(F.col("status") == OK).select(*keys, "page_no", "request_cursor", "next_cursor", "record_count")
    ok = with_previous(
        ok, keys, ["page_no"], F.floor(F.col("page_no") / PAGE_BLOCK), ["page_no", "next_cursor"]
    )
    ends = broadcast_if_small(totals.select(*keys, "_end_page"))
    chain = (
        ok.join(ends, keys, "left")
        .filter(F.col("_end_page").isNull() | (F.col("page_no") <= F.col("_end_page")))
        .groupBy(*keys)
        .agg(
            F.count_if(
                F.col("prev_page_no").isNotNull() & ~F.col("request_cursor").eqNullSafe(F.col("prev_next_cursor"))
            ).alias("cursor_breaks"),
            F.sum("record_count").cast("bigint").alias("records"),
        )
    )
    out = totals.join(chain, keys, "left")
    breaks = F.coalesce(F.col("cursor_breaks"), F.lit(0)).cast("bigint")
    return out.select(
        *keys,
        F.col("pages").cast("bigint").alias("pages"),
        F.col("throttles").cast("bigint").alias("throttles"),
        F.coalesce(F.col("_retry"), F.lit(0)).cast("bigint").alias("retry_seconds"),
        breaks.alias("cursor_breaks"),
        F.coalesce(F.col("has_terminal"), F.lit(False)).alias("has_terminal"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.when(F.col("_failed"), "failed")
        .when((breaks > 0) | ~F.coalesce(F.col("has_terminal"), F.lit(False)), "incomplete")
        .otherwise("complete")
        .alias("verdict"),
    )


def ticket_run_bounds(pages: DataFrame) -> DataFrame:
    """Per ticket run: whether it aborted and the page_no of its first terminal page."""
    t = pages.filter(F.col("entity") == "tickets")
    return t.groupBy("run_id").agg(
        F.max(_is_failure(F.col("status"))).alias("aborted"),
        F.min(F.when(_terminal(F.col("entity")), F.col("page_no"))).alias("end_page"),
    )


def ticket_page_scan(pages: DataFrame, versions: DataFrame) -> DataFrame:
    """Ticket records of non-aborted runs, on pages up to the first terminal one.

    A run with no terminal page keeps all its pages. Records exist only on
    responses that carried a body, so a run-level bound is enough to drop
    stray pages after the terminal one.
    """
    bounds = broadcast_if_small(
        ticket_run_bounds(pages).filter(~F.col("aborted")).select(
            F.col("run_id").alias("_run"), F.col("end_page").alias("_end_page")
        )
    )
    return (
        versions.join(bounds, versions["run_id"] == bounds["_run"], "inner")
        .filter(F.col("_end_page").isNull() | (F.col("page_no") <= F.col("_end_page")))
        .drop("_run", "_end_page")
    )


def user_run_bounds(pages: DataFrame) -> DataFrame:
    """Per user run: first response status, first failed page, first terminal page."""
    u = pages.filter(F.col("entity") == "users")
    return u.groupBy("run_id").agg(
        F.min_by(F.col("status"), F.col("page_no")).alias("first_status"),
        F.min(F.when(_is_failure(F.col("status")), F.col("page_no"))).alias("fail_page"),
        F.min(F.when(_terminal(F.col("entity")), F.col("page_no"))).alias("end_page"),
    )


def user_page_scan(pages: DataFrame, records: DataFrame, require_first_ok: bool = True) -> DataFrame:
    """User records of each run: pages before the first failed response, through the first
    page with ``has_more`` false. With ``require_first_ok``, a run whose first response
    failed yields nothing (the export keeps nothing it could not start)."""
    b = user_run_bounds(pages)
    if require_first_ok:
        b = b.filter(F.col("first_status") == OK)
    bounds = broadcast_if_small(
        b.select(F.col("run_id").alias("_run"), F.col("fail_page").alias("_fail"), F.col("end_page").alias("_end"))
    )
    return (
        records.join(bounds, records["run_id"] == bounds["_run"], "inner")
        .filter(F.col("_fail").isNull() | (F.col("page_no") < F.col("_fail")))
        .filter(F.col("_end").isNull() | (F.col("page_no") <= F.col("_end")))
        .drop("_run", "_fail", "_end")
    )
