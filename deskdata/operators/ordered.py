"""The previous row in order within a key, without one task per hot key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a key that holds a third of the data (one run, one automated
requester) would then be sorted by a single executor. ``with_previous``
splits each key by a bucket that grows with the order (a page block, a day):

1. ``lag`` inside ``(key, bucket)`` gives the predecessor for every row but
   the first of its bucket;
2. the last row of each ``(key, bucket)`` is found with a partial aggregate;
3. a window over those per-bucket rows (one per non-empty bucket, bounded by
   the key's span, not its volume) gives each bucket the last row of the
   previous non-empty bucket, which is joined back to the bucket's first row.

The result equals ``lag`` over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row.

    ``order`` must be a total order within a key (ties would make the
    predecessor arbitrary), and ``bucket`` must not decrease along it.
    """
    keys = list(keys)
    b = "_bucket"
    d = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    d = d.withColumn("_first_in_bucket", F.row_number().over(w) == 1)
    for c in carry:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))

    last = d.groupBy(*keys, b).agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.struct(*order)).alias("_last")
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    handoff = last.select(
        *[F.col(k).alias(f"_hk_{i}") for i, k in enumerate(keys)],
        F.col(b).alias("_hk_b"),
        F.lag("_last").over(wb).alias("_prev_last"),
    )
    cond = [d[k].eqNullSafe(handoff[f"_hk_{i}"]) for i, k in enumerate(keys)]
    cond.append(d[b] == handoff["_hk_b"])
    out = d.join(handoff, cond, "left").drop(*[f"_hk_{i}" for i in range(len(keys))], "_hk_b")
    for c in carry:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_first_in_bucket"), F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    drop = [b, "_first_in_bucket", "_prev_last"] + [f"_lag_{c}" for c in carry]
    return out.drop(*drop)
