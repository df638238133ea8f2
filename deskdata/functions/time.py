"""Time helpers: UTC periods, reporting moments and exact durations."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskdata.config import DEFAULT_AS_OF

GRAINS = ("day", "week", "month")

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def as_of_literal(as_of: datetime | str | None = None) -> Column:
    """A timestamp literal for the reporting moment (UTC); never the wall clock."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of.astimezone(timezone.utc)).cast("timestamp")


def period_start(ts: Column, grain: str = "day") -> Column:
    """The UTC day, Monday-based week or month holding ``ts``, as a date."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return F.to_date(F.date_trunc(grain, ts))


def next_period(start: Column, grain: str = "day") -> Column:
    """The start date of the period after the one starting at ``start``."""
    if grain == "day":
        return F.date_add(start, 1)
    if grain == "week":
        return F.date_add(start, 7)
    return F.add_months(start, 1)


def step_interval(grain: str) -> Column:
    return F.expr({"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH"}[grain])


def micros_between(start: Column, end: Column) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Elapsed minutes, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_MINUTE)).cast("bigint")
