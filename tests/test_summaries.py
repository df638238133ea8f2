"""Stored duration summaries against exact ranks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

from oracle import duck_rows
from deskdata.operators.tickets import kpi_base
from deskdata.plans import summaries
from deskdata.plans.kpis_sql import CURRENT_TICKETS_CTE
from deskdata.sources import landed

VALUES_SQL = f"""
WITH {CURRENT_TICKETS_CTE}
SELECT 'reply', strftime(created_at, '%Y-%m-01'), priority, channel, CAST(group_id AS VARCHAR), reply_minutes
FROM base WHERE reply_minutes IS NOT NULL
UNION ALL
SELECT 'resolution', strftime(created_at, '%Y-%m-01'), priority, channel, CAST(group_id AS VARCHAR), full_res
FROM base WHERE is_resolved AND full_res IS NOT NULL
"""


def _exact(path):
    values = defaultdict(list)
    for measure, month, priority, channel, group, minutes in duck_rows(VALUES_SQL, path)[1]:
        for m in (month, None):
            for cell in (("all", None), ("priority", priority), ("channel", channel), ("group", group)):
                values[(measure, m, *cell)].append(minutes)
    return {k: sorted(v) for k, v in values.items()}


def _rank_error(values, value, p):
    """Distance from the wanted rank to the nearest one that ``value`` holds."""
    low, high, wanted = bisect_left(values, value) + 1, bisect_right(values, value), ceil(p * len(values))
    assert low <= high, "not one of the values"
    return max(low - wanted, wanted - high, 0)


def _check(spark, path):
    exact = _exact(path)
    rows = summaries.duration_summaries(spark, path).collect()
    assert len(rows) == len(exact)
    for r in rows:
        values = exact[(r.measure, r.month_start and str(r.month_start), r.dimension, r.value)]
        assert r.tickets == len(values)
        for value, p in ((r.approx_median, 0.5), (r.approx_p90, 0.9)):
            assert _rank_error(values, value, p) <= max(1, 0.01 * len(values))


def test_percentiles_stay_within_one_percent_of_ranks(spark, data_dir):
    for folder in ("sf0.1", "odd"):
        _check(spark, f"{data_dir}/{folder}")


def test_small_summaries_answer_any_slice_within_a_bounded_size(spark, data_dir):
    tickets = kpi_base(landed.ticket_versions(spark, f"{data_dir}/sf0.1"))
    stored = summaries.daily_summaries(tickets, size=50).filter("measure = 'reply'")
    merged = stored.groupBy().agg({"tickets": "sum"}).first()[0]
    year = summaries.summarised(stored.filter("year(day) = 2024 AND priority = 'low'"), ["channel"], {"p50": 0.5})
    whole = summaries.summarised(stored, ["measure"], {"p50": 0.5}).first()
    assert whole.tickets == merged and year.count() > 1
    sizes = stored.selectExpr("max(length(summary)) AS n").first().n
    assert sizes < 50 * 8 * 4
