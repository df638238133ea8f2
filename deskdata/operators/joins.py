"""Join helpers with an explicit bound on what is broadcast.

A side is broadcast only after counting it and finding it within a bound;
above the bound the join stays a shuffle join (and AQE may still split skewed
partitions). Counting a small side is cheap: it is either a fixed reference
table or an aggregate that is already small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows we are willing to ship to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
