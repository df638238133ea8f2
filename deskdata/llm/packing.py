"""Packing of token sequences by hierarchical best fit.

Every document becomes pieces of at most ``capacity`` tokens. The task that
encodes a partition also packs its pieces: the largest first, each into the
fullest sequence that still has room for it. Nearly full sequences are done.
All others are items of the next round, where far fewer tasks merge them by
the same rule, and so on up a tree, until one task has seen all that is left
or merging gains nothing. A task holds a bounded number of pieces at any time,
and every round is written to the shared folder before the next one starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.llm.byte_bpe import loaded
from deskdata.llm.text import ragged, slices

PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())])
#: A sequence under construction: how many tokens it holds, in which pieces.
SCHEMA = (
    "sequence_id long, size int, pieces array<struct<doc_id: long, piece: int, start: long, length: int, ids_crc32: long>>"
)
_NAMES = ["sequence_id", "size", "pieces"]
#: Pieces that one task packs at once.
TASK_PIECES = 1_000_000


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: items go, largest first, into the fullest bin with room for them."""
    bins = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    whole = int((sizes >= capacity).sum())
    bins[order[:whole]] = np.arange(whole)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by the room they have
    rooms, count, placed = 0, whole, []  # bit r of rooms: a bin with room r is open
    for size in sizes[order[whole:]].tolist():
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, count
            count += 1
        placed.append(own)
        if room > size:
            open_bins[room - size].append(own)
            rooms |= 1 << (room - size)
    bins[order[whole:]] = placed
    return bins


def _merged(sizes: np.ndarray, lengths: np.ndarray, pieces: pa.StructArray, capacity: int, first_id: int) -> pa.RecordBatch:
    """Pack items, item i made of the next ``lengths[i]`` of ``pieces``, into sequences."""
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    taken = pieces.take(pa.array(ragged(starts[order], lengths[order])))
    ends = np.cumsum(np.bincount(bins, lengths)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), taken)
    total = np.bincount(bins, sizes).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(first_id + np.arange(len(total))), pa.array(total), lists], _NAMES)


def _packed(parts: Iterator[tuple[np.ndarray, np.ndarray, pa.StructArray]], capacity: int, most: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Pack a partition's items, ``most`` pieces at a time. Ids are unique over all tasks and turns."""
    first_id = (turn << 24 | TaskContext.get().partitionId()) << 30
    waiting: list = []

    def packed() -> pa.RecordBatch:
        sizes, lengths = (np.concatenate([part[k] for part in waiting]) for k in (0, 1))
        return _merged(sizes, lengths, pa.concat_arrays([part[2] for part in waiting]), capacity, first_id)

    for part in parts:
        waiting.append(part)
        if sum(len(pieces) for _, _, pieces in waiting) >= most:
            batch = packed()
            first_id += batch.num_rows
            waiting = []
            yield batch
    if waiting:
        yield packed()


def _cut(doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray, capacity: int, end_id: int) -> pa.StructArray:
    """The pieces of each document with its end id: only the first one may be shorter than ``capacity``."""
    ids = np.insert(ids.astype("<u4"), first[1:], end_id)
    totals = np.diff(first) + 1
    counts = -(-totals // capacity)
    owner = np.repeat(np.arange(len(totals)), counts)
    piece = ragged(np.zeros(len(totals), np.int64), counts)
    short = totals - (counts - 1) * capacity
    start = np.where(piece == 0, 0, short[owner] + (piece - 1) * capacity)
    length = np.where(piece == 0, short[owner], capacity)
    begin = (first[:-1] + np.arange(len(totals)))[owner] + start
    held = memoryview(ids.tobytes())
    sums = [zlib.crc32(held[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
    columns = [doc_ids.take(pa.array(owner)), piece.astype(np.int32), start, length.astype(np.int32), np.array(sums, np.int64)]
    return pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], fields=list(PIECE))


def pack_documents(
    documents: DataFrame, capacity: int = 1024, end_id: int = 2, slack: int = 0, task_pieces: int = TASK_PIECES, ranks_file: str | None = None
) -> DataFrame:
    """One row per piece of every document: its place in a sequence of at most ``capacity`` tokens.

    ``documents`` has ``doc_id`` and ``text``. A document is its token ids and
    ``end_id``; a null or empty text is the end id alone. Only a document of
    more than ``capacity`` tokens is cut. Rows that repeat a ``doc_id`` are
    documents of their own. Returned are ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32``
    (checksum of its ids as little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset`` (tokens of the sequence before it).

    A sequence with at most ``slack`` tokens of room is done; the others are
    merged in further rounds, ``task_pieces`` pieces to a task.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "packing")

    def encode_and_pack(batches):
        model = loaded(ranks_file)

        def items():
            for batch in slices(batches):
                pieces = _cut(batch["doc_id"], *model.encode(batch["text"]), capacity, end_id)
                yield pieces.field("length").to_numpy().astype(np.int64), np.ones(len(pieces), np.int64), pieces

        yield from _packed(items(), capacity, task_pieces, 0)
        model.cache.forget()

    def merge(batches, turn):
        items = ((b["size"].to_numpy().astype(np.int64), b["pieces"].value_lengths().to_numpy().astype(np.int64), b["pieces"].flatten()) for b in batches)
        yield from _packed(items, capacity, task_pieces, turn)

    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_and_pack, SCHEMA).write.parquet(f"{path}/0")
    done, turn, before = [], 0, None
    while True:
        packed = spark.read.schema(SCHEMA).parquet(f"{path}/{turn}")
        full = F.col("size") >= capacity - slack
        left, pieces = packed.filter(~full).agg(F.count("*"), F.coalesce(F.sum(F.size("pieces")), F.lit(0))).first()
        tasks = -(-pieces // task_pieces)
        if not left or before is not None and (before[1] <= 1 or left > 0.99 * before[0]):
            done.append(packed)
            break
        done.append(packed.filter(full))
        before, turn = (left, tasks), turn + 1
        merged = packed.filter(~full).repartition(tasks).mapInArrow(lambda batches, turn=turn: merge(batches, turn), SCHEMA)
        merged.write.parquet(f"{path}/{turn}")
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)

    def placed(batches):
        for batch in batches:
            lists = batch["pieces"]
            counts = lists.value_lengths().to_numpy()
            pieces = lists.flatten()
            ends = np.cumsum(pieces.field("length").to_numpy(), dtype=np.int64)
            before = np.concatenate([[0], ends])
            offset = before[:-1] - np.repeat(before[np.cumsum(counts) - counts], counts)
            ids = np.repeat(batch["sequence_id"].to_numpy(), counts)
            columns = dict(zip([f.name for f in PIECE], pieces.flatten(), strict=True)) | {"sequence_id": pa.array(ids), "offset": pa.array(offset)}
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns.values(), kinds, strict=True)], list(columns))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    kinds = [pa.int32() if part.endswith(" int") else pa.int64() for part in schema.split(", ")]
    return sequences.mapInArrow(placed, schema)
