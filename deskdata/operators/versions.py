"""Choosing versions of keyed records.

Landed records repeat: the same ticket arrives once per exported change, a
page boundary repeats a record, a failed run is resent, a late record lands
runs after its update. Three rules pick rows out of that:

* ``first_arrival``  keeps the first arrival of every key (the export job's
  deduplication of ``(id, updated_at)``);
* ``latest_version`` keeps the newest version per key, first arrival on ties
  (the state a warehouse table stores);
* ``version_history`` gives every distinct version its validity interval.

Arrival order is a column (``run_id, page_no, pos``), never the order rows
happen to have, because no order survives a shuffle. Each rule is a
``row_number`` over a window partitioned by the key; Spark plans a partial
``WindowGroupLimit`` before the shuffle, so at most one row per key and map
partition crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskdata.operators.joins import BROADCAST_MAX_ROWS
from deskdata.operators.reuse import materialize

ARRIVAL = ("run_id", "page_no", "pos")


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in names]


def first_arrival(
    df: DataFrame, keys: Sequence[str] = ("id", "updated_at"), order: Sequence[str] = ARRIVAL
) -> DataFrame:
    """Keep the first arrival of each key; later copies go even if they differ."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_of_few_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL, max_repeated: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The rows of ``first_arrival``, shuffling only records whose key repeats.

    Suits wide records that seldom repeat. With more than ``max_repeated``
    repeated keys, all records are shuffled.
    """
    repeated = df.groupBy(*keys).agg(F.count("*").alias("_times")).filter("_times > 1")
    repeated = materialize(repeated.select(*[F.col(k).alias(f"_key_{k}") for k in keys]))
    if repeated.count() > max_repeated:
        return first_arrival(df, keys, order)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    again = first_arrival(df.join(F.broadcast(repeated), same, "left_semi"), keys, order)
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(again)


def latest_version(
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    version: str = "updated_at",
    order: Sequence[str] = ARRIVAL,
) -> DataFrame:
    """Newest row per key by ``version``; the earliest arrival breaks ties."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), *_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def version_history(
    df: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    order: Sequence[str] = ARRIVAL,
) -> DataFrame:
    """One row per distinct ``(key, version)`` with ``valid_from``, ``valid_to``, ``is_current``.

    Each version is represented by its earliest arrival, and versions are
    ordered by ``version`` itself, so a late delivery slots into its place.
    ``valid_to`` is exclusive and NULL for the newest version.
    """
    versions = first_arrival(df, keys=(key, version), order=order)
    w = Window.partitionBy(key).orderBy(F.col(version))
    return (
        versions.withColumn("valid_from", F.col(version))
        .withColumn("valid_to", F.lead(version).over(w))
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def concat_batches(*batches: DataFrame) -> DataFrame:
    """Bag union of record batches whose fields may differ (missing fields, nested too, are NULL)."""
    if not batches:
        raise ValueError("concat_batches needs at least one batch")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
