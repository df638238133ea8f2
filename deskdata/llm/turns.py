"""Repair of conversation structure at least cost.

A conversation is sound when its roles read: perhaps a system turn, then user
and assistant in turn, each pair complete. Blank turns and repeats are deleted;
for the rest the cheapest edits are searched: keep a turn (K, free), give it
the role that is due (R, 2), delete it (D, 3), or insert an empty turn of the
due role (I, 2). A turn that breaks off costs 1 more unless it is deleted.

The search goes from the last turn to the first and keeps, for each state that
the roles so far can be in, the cost of the rest. These cost vectors, less
their smallest entry, are few, so the vector that any block of ``BLOCK`` turns
leads to is looked up in a table made once (the method of the Four Russians).
The edits are then read forwards, each block expanded between its two vectors;
of equally cheap edits the least letter is taken, which gives the least string.

A conversation may be of any length: its turns are cut into chunks of bounded
size. For chunks at the edge of one, which may go on in another, a table of
what each possible end leads to is passed on instead of their turns.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.llm.text import slices

START, SYSTEM, USER, ASSISTANT = range(4)  # what the last role was
#: The state that a kept turn leads to, by state and by the turn's role (system, user, assistant, other).
_KEPT = [[SYSTEM, USER, None, None], [None, USER, None, None], [None, None, ASSISTANT, None], [None, USER, None, None]]
#: The state that a turn of the due role leads to.
_DUE = [USER, USER, ASSISTANT, USER]
#: Symbols: roles 0 to 3, the same broken off 4 to 7, a turn to delete, and no turn at all.
DELETED, NOTHING = 8, 9
BLOCK = 4
DUPLICATE = 10  # a symbol of stored turns, searched as DELETED
_WHITE = r"' \t\n\u000b\f\r'"
_NAMES = [None, None, "user", "assistant"]


def _closed(costs: list[int]) -> list[int]:
    """The same costs where turns of the due role may be inserted first."""
    for _ in range(3):
        costs = [min(c, 2 + costs[_DUE[q]]) for q, c in enumerate(costs)]
    return costs


def _options(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in this state: letter, cost, next state."""
    if symbol == DELETED:
        return [("D", 3, state)]
    role, more = symbol % 4, symbol // 4
    kept = _KEPT[state][role]
    return [("D", 3, state), *([("K", more, kept)] if kept is not None else []), ("R", 2 + more, _DUE[state])]


class CostTables:
    """All normalised cost vectors, and what blocks of turns make of them."""

    def __init__(self):
        end = tuple(_closed([0, 99, 99, 0]))
        self.vectors = [end]
        numbers = {end: 0}
        step = []
        for vector in self.vectors:  # grows as new vectors are found
            row = []
            for symbol in range(NOTHING):
                costs = _closed([min(c + vector[to] for _, c, to in _options(symbol, q)) for q in range(4)])
                least = tuple(c - min(costs) for c in costs)
                if least not in numbers:
                    numbers[least] = len(self.vectors)
                    self.vectors.append(least)
                row.append(numbers[least])
            step.append([*row, len(step)])
        self.step = np.array(step, np.int16)
        blocks = self.step  # by vector and code; a code's lowest digit is the last turn
        for _ in range(BLOCK - 1):
            blocks = self.step[blocks].swapaxes(1, 2).reshape(len(step), -1)
        self.blocks = blocks.tolist()

    @lru_cache(1 << 17)
    def edits(self, vector: int, symbol: int, state: int) -> tuple[str, int]:
        """The letters for one turn, with insertions before it, and the next state; ``vector`` is what follows."""
        if symbol == NOTHING:
            return "", state
        after = self.vectors[vector]
        costs = _closed([min(c + after[to] for _, c, to in _options(symbol, q)) for q in range(4)])
        letters = ""
        while True:
            best = [(letter, to) for letter, c, to in [*_options(symbol, state), ("I", 2, None)]
                    if c + (costs[_DUE[state]] if to is None else after[to]) == costs[state]]
            letter, to = min(best, key=lambda option: option[0])
            letters += letter
            if to is not None:
                return letters, to
            state = _DUE[state]

    @lru_cache(1 << 17)
    def expanded(self, vector: int, code: int, state: int) -> tuple[tuple[str, ...], int]:
        """The letters for each turn of a block, and the state after it."""
        symbols = [code // 10**j % 10 for j in range(BLOCK)]  # the last turn first
        vectors = [vector]
        for symbol in symbols[:-1]:
            vectors.append(int(self.step[vectors[-1], symbol]))
        out = []
        for symbol, after in zip(reversed(symbols), reversed(vectors), strict=True):
            letters, state = self.edits(after, symbol, state)
            out.append(letters)
        return tuple(out), state

    def codes(self, symbols: np.ndarray) -> list[int]:
        """Block codes of a run of turns, filled up in front."""
        padded = np.full(-(-len(symbols) // BLOCK) * BLOCK, NOTHING)
        padded[len(padded) - len(symbols) :] = symbols
        return (padded.reshape(-1, BLOCK) @ 10 ** np.arange(BLOCK)[::-1]).tolist()

    def repair(self, symbols: np.ndarray, vector: int = 0, state: int = START) -> tuple[list[str], int]:
        """The letters for each turn, and the state after the last; ``vector`` is what follows them."""
        codes = self.codes(symbols)
        after = []
        for code in reversed(codes):
            after.append(vector)
            vector = self.blocks[vector][code]
        letters: list[str] = []
        for code, follows in zip(codes, reversed(after), strict=True):
            some, state = self.expanded(follows, code, state)
            letters += some
        return letters[len(letters) - len(symbols) :], state

    def to_end(self, state: int) -> str:
        """Insertions after the last turn of a conversation."""
        return {USER: "I", SYSTEM: "II"}.get(state, "")

    def summary(self, symbols: np.ndarray) -> tuple[list[int], list[int]]:
        """For each vector that may follow: the vector before these turns, and the state that each state leads to."""
        codes = self.codes(symbols)
        before = []
        for vector in range(len(self.vectors)):
            for code in reversed(codes):
                vector = self.blocks[vector][code]
            before.append(vector)
        return before, [self.repair(symbols, v, q)[1] for v in range(len(self.vectors)) for q in range(4)]


@lru_cache(1)
def tables() -> CostTables:
    return CostTables()


def _coded(turns: DataFrame) -> DataFrame:
    """The turns with their role's number ``who``, their ``symbol``, and a ``key`` that equal turns share."""
    end = F.expr(f"right(trim(TRAILING {_WHITE} FROM text), 1)")
    who = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.left("role", F.lit(1))), F.lit(0))
    who = F.when(who > 0, who - 1).otherwise(3).cast("int")
    symbol = F.when(F.coalesce(end, F.lit("")) == "", DELETED).when(end.isin(*".!?"), F.col("who")).otherwise(F.col("who") + 4)
    key = F.unhex(F.md5(F.to_json(F.struct("role", "text")).cast("binary")))
    given = turns.select("conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    return given.withColumn("who", who).withColumn("symbol", symbol.cast("int")).withColumn("key", key)


_TURN = ["turn", "role", "text", "who", "symbol"]


def _chunked(batches, names: list[str]):
    """One row for each run of turns of one conversation: its place, whether others may continue it, turns and keys."""
    at = TaskContext.get().partitionId() << 40
    for batch in slices(batches):
        n = batch.num_rows
        conversation = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        starts = np.flatnonzero(np.diff(conversation, prepend=-1))
        lengths = np.diff([*starts, n])
        run = np.repeat(np.arange(len(starts)), lengths)
        keys = batch["key"].dictionary_encode().indices.to_numpy()
        repeated = np.ones(n, bool)
        repeated[np.unique(run * n + keys, return_index=True)[1]] = False
        symbols = batch["symbol"].to_numpy()
        symbols = np.where(repeated & (symbols < DELETED), DUPLICATE, symbols)
        edge = np.isin(np.arange(len(starts)), [0, len(starts) - 1])
        offsets = pa.array([*starts, n], pa.int32())
        turns = pa.StructArray.from_arrays([*(batch[c] for c in _TURN[:-1]), pa.array(symbols, pa.int32())], _TURN)
        own = batch["key"].take(pa.array(np.arange(n), mask=~edge[run] | (symbols >= DELETED)))
        lists = [pa.ListArray.from_arrays(offsets, part) for part in (turns, own)]
        yield pa.RecordBatch.from_arrays([batch["conv_id"].take(pa.array(starts)), pa.array(at + 8 * starts), pa.array(edge), *lists], names)
        at += 8 * n + 8  # a turn has a few edits at most


def _summed_up(batches):
    """What the turns of a chunk make of every cost vector and state, with repeats of earlier chunks marked."""
    for batch in batches:
        rows = []
        for symbols, fresh in zip(batch["symbols"].to_pylist(), batch["fresh"].to_pylist(), strict=True):
            symbols = np.array(symbols)
            new = np.zeros(len(symbols), bool)
            new[fresh or []] = True
            symbols[(symbols < DELETED) & ~new] = DUPLICATE
            rows.append((symbols.tolist(), *tables().summary(np.minimum(symbols, DELETED))))
        columns = [pa.array(c, pa.list_(pa.int32())) for c in (zip(*rows, strict=True) if rows else [[]] * 3)]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], batch["last_who"], *columns], ["conv_id", "chunk", "last_who", "symbols", "before", "leads"])


def _connected(batches):
    """For each chunk of a conversation: the vector that follows it, the state and role before it, and whether it is the last."""
    for batch in batches:
        rows = []
        for chunks in batch["chunks"].to_pylist():
            vector, follows = 0, []
            for chunk in reversed(chunks):
                follows.append(vector)
                vector = chunk["before"][vector]
            state, who = START, -1
            for chunk, after in zip(chunks, reversed(follows), strict=True):
                rows.append((chunk["chunk"], after, state, who, chunk is chunks[-1]))
                state, who = chunk["leads"][4 * after + state], chunk["last_who"]
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["chunk", "vector", "state", "who", "last"])


def _edited(batches, names: list[str]):
    """The edits of each chunk, one row for each."""
    search = tables()
    for batch in batches:
        turns = batch["turns"].flatten()
        lengths = batch["turns"].value_lengths().to_numpy()
        given = turns.field("symbol").to_numpy()
        who = turns.field("who").to_numpy().tolist()
        own, source, letters, roles, places, faults, odd = [], [], [], [], [], [], []
        at = 0
        rows = zip(*(batch[c].to_pylist() for c in ("chunk", "symbols", "vector", "state", "who", "last")), lengths.tolist(), strict=True)
        for k, (place, symbols, vector, state, before, last, n) in enumerate(rows):
            symbols = given[at : at + n] if symbols is None else np.array(symbols)
            found, end = search.repair(np.minimum(symbols, DELETED), vector, state)
            if last:
                found.append(search.to_end(end))
            for i, some in enumerate(found):
                for letter in some:
                    role = None
                    if letter in "IR":
                        state = _DUE[state]
                        role = _NAMES[state]
                    elif letter == "K":
                        state = _KEPT[state][who[at + i]]
                    inserted = letter == "I"
                    own.append(k)
                    source.append(None if inserted else at + i)
                    letters.append(letter)
                    roles.append(role)
                    places.append(place)
                    faults.append(None if inserted else _FAULTS[symbols[i]])
                    odd.append(not inserted and before >= 0 and (before, who[at + i]) not in _FOLLOWS)
                    if not inserted:
                        before = who[at + i]
                    place += 1
            at += n
        taken = turns.take(pa.array(source, pa.int64()))
        inserted = pa.array([s is None for s in source], pa.bool_())
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"].take(pa.array(own, pa.int64())), pa.array(places, pa.int64()), taken.field("turn"),
            pa.array(letters, pa.string()), pc.coalesce(pa.array(roles, pa.string()), taken.field("role")),
            pc.if_else(inserted, "", taken.field("text")), pa.array(faults, pa.string()), pa.array(odd, pa.bool_()),
        ], names)


_FOLLOWS = {(0, 1), (1, 2), (2, 1)}
_FAULTS = [None] * 4 + ["truncated"] * 4 + ["blank", None, "duplicate"]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit that makes each conversation sound at least cost, in order of ``place``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken
    in order of ``turn``, nulls first, then of role and text. A role
    counts by its first letter (s, u, a; any other must change or go). A turn's
    fault is the first that holds: ``blank`` (null or white space only),
    ``duplicate`` (role and text stood earlier in the conversation) or
    ``truncated`` (its last visible character is none of ``.!?``).

    Returned are ``conv_id``, ``place``, ``turn`` (null if inserted), ``edit``
    (K, R, D or I), ``role`` and ``text`` after the edit (of a deleted turn: as
    it was), ``fault``, and ``misplaced``: the role may not follow the one
    before it in the given conversation. What remains of a conversation are
    the rows whose edit is not D. Rows without a ``conv_id`` are one conversation.
    """
    spark = turns.sparkSession
    path = f"{fresh_dir(spark, 'turns')}/chunks"
    order = ["conv_id", "turn", "role"]
    coded = _coded(turns).repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
    schema = coded.select(
        "conv_id", F.lit(0).cast("long").alias("chunk"), F.lit(True).alias("edge"), F.array(F.struct(*_TURN)).alias("turns"), F.array("key").alias("keys")
    ).schema
    coded.mapInArrow(partial(_chunked, names=schema.names), schema).write.parquet(path)
    chunks = spark.read.parquet(path)

    edges = chunks.filter("edge").select(
        "conv_id", "chunk", F.transform("turns", lambda t: t["symbol"]).alias("symbols"), F.element_at("turns", -1)["who"].alias("last_who"), "keys"
    )
    first = edges.select("conv_id", "chunk", F.posexplode("keys").alias("at", "key")).filter("key is not null")
    first = first.groupBy("conv_id", "key").agg(F.min(F.struct("chunk", "at")).alias("first")).select("first.*")
    fresh = first.groupBy("chunk").agg(F.collect_list("at").alias("fresh"))  # places within one chunk
    kind = next(f.dataType.simpleString() for f in schema if f.name == "conv_id")
    summed = edges.drop("keys").join(fresh, "chunk", "left").select("conv_id", "chunk", "last_who", "symbols", "fresh").mapInArrow(
        _summed_up, f"conv_id {kind}, chunk long, last_who int, symbols array<int>, before array<int>, leads array<int>"
    )
    # one short row for each chunk, that is for thousands of turns where a conversation is long
    linked = summed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "before", "leads", "last_who"))).alias("chunks"))
    linked = linked.select("chunks").mapInArrow(_connected, "chunk long, vector int, state int, who int, last boolean")
    plan = summed.select("chunk", "symbols").join(linked, "chunk")

    whole = chunks.filter("not edge").select("conv_id", "chunk", "turns", F.lit(None).cast("array<int>").alias("symbols"),
        F.lit(0).alias("vector"), F.lit(START).alias("state"), F.lit(-1).alias("who"), F.lit(True).alias("last"))
    parts = chunks.filter("edge").select("conv_id", "chunk", "turns").join(plan, "chunk").select(whole.columns)
    out = f"conv_id {kind}, place long, turn long, edit string, role string, text string, fault string, misplaced boolean"
    names = ["conv_id", "place", "turn", "edit", "role", "text", "fault", "misplaced"]
    return whole.unionByName(parts).mapInArrow(partial(_edited, names=names), out)
