"""Stand-ins for ids: one to one, repeatable with the same key, and never an original id.

An id is split into two halves of 31 bits, and each half in turn is changed by
a keyed hash of the other (a Feistel network). That is a permutation, so
different ids stay different without a table of what was given out; and
whoever lacks the key cannot undo it. Stand-ins are negative, original ids are
not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskdata.operators.publish import CheckFailed

_HALF = (1 << 31) - 1
_ROUNDS = 6


def stand_in(value: Column, kind: str, key: str) -> Column:
    """The stand-in of an id of some ``kind``; equal ids of different kinds get different ones."""
    # each turn is evaluated once: the halves travel as a struct through a fold over the turns
    start = F.struct(F.shiftright(value, 31).alias("a"), value.bitwiseAND(F.lit(_HALF)).alias("b"))
    step = F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)),
        start,
        lambda halves, turn: F.struct(halves["b"].alias("a"), halves["a"].bitwiseXOR(_turned(halves["b"], turn, kind, key)).alias("b")),
        lambda halves: -(F.shiftleft(halves["a"], 31) + halves["b"]) - 1,
    )
    return F.when(value.isNotNull(), step)


def _turned(half: Column, turn: Column, kind: str, key: str) -> Column:
    text = F.concat_ws(":", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string"))
    return F.conv(F.left(F.sha2(text, 256), F.lit(8)), 16, 10).cast("bigint").bitwiseAND(F.lit(_HALF))


def require_plain_ids(df: DataFrame, columns: list[str]) -> None:
    """Fail unless every id lies where stand-ins do not: from 0 to below 2 ** 62."""
    outside = reduce(lambda a, b: a | b, [(F.col(c) < 0) | (F.col(c) >= 1 << 62) for c in columns])
    if not df.filter(outside).isEmpty():
        raise CheckFailed(f"ids outside 0 to 2 ** 62 in {columns}")
