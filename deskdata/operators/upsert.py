"""Keyed upsert that never rolls a record back.

``upsert(stored, changes)`` inserts rows for new keys and replaces a stored
row only with a strictly newer version; on equal versions the stored row
stays. Replaying a batch, or delivering an old version late, therefore
changes nothing. Each surviving row is tagged ``kept``, ``inserted`` or
``replaced`` so callers can count what a batch did and rewrite only the
child rows of tickets that changed.

``upsert_in_turn(stored, changes, turn)`` does the same for many batches in one
pass: it returns the rows that are stored when their turn comes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = ("id",),
    version: str = "updated_at",
) -> DataFrame:
    """Merged rows (``stored`` columns) plus an ``_action`` column."""
    cols = stored.columns
    s = stored.withColumn("_src", F.lit(0))
    c = changes.select(*cols).withColumn("_src", F.lit(1))
    both = s.unionByName(c)
    by_key = Window.partitionBy(*keys)
    w = by_key.orderBy(F.col(version).desc_nulls_last(), F.col("_src"))
    ranked = both.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_had", F.max((F.col("_src") == 0).cast("int")).over(by_key)
    )
    action = (
        F.when(F.col("_src") == 0, F.lit("kept"))
        .when(F.col("_had") == 1, F.lit("replaced"))
        .otherwise(F.lit("inserted"))
    )
    return ranked.filter(F.col("_rn") == 1).select(*cols, action.alias("_action"))


def upsert_in_turn(
    stored: DataFrame,
    changes: DataFrame,
    turn: Sequence[str],
    measure: str,
    keys: Sequence[str] = ("id",),
    version: str = "updated_at",
) -> DataFrame:
    """The rows of ``changes`` that are inserted or replace a row, taken in the order of ``turn``.

    Adds ``_action`` and ``_grown``, by how much the row's ``measure`` exceeds
    that of the row it replaces.
    """
    both = stored.select(*changes.columns, F.lit(0).alias("_src")).unionByName(changes.withColumn("_src", F.lit(1)))
    before = Window.partitionBy(*keys).orderBy("_src", *turn).rowsBetween(Window.unboundedPreceding, -1)
    newer = F.col("_had").isNull() | (F.col(version) > F.col("_newest")) | (F.col("_newest").isNull() & F.col(version).isNotNull())
    marked = both.withColumns({"_had": F.max("_src").over(before), "_newest": F.max(version).over(before)}).withColumn("_new", newer)
    was = F.last(F.when(F.col("_new"), F.col(measure)), ignorenulls=True).over(before)
    marked = marked.withColumn("_grown", F.col(measure) - F.coalesce(was, F.lit(0)))
    action = F.when(F.col("_had").isNull(), F.lit("inserted")).otherwise(F.lit("replaced")).alias("_action")
    return marked.filter((F.col("_src") == 1) & F.col("_new")).select(*changes.columns, action, "_grown")
