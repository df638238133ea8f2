"""Benchmark decontamination: short test items inside long documents.

A size-partitioned MinHash containment search. Items are partitioned by the
number of their shingles; each partition keeps so many of an item's smallest
hashes that a document holding ``similarity`` of the item's shingles must hold
one of them: at most n - ceil(similarity * n) shingles may be absent, so one
more than that suffices. A document's own MinHash would say little about a
short passage in it, so documents are probed with all their shingles. Every
candidate is then verified by counting the item's shingles in the document.

Nulls and empty texts hold nothing and are found nowhere. An item of fewer
than ``width`` words is one shingle, found where its words stand in a row.
Repeated documents are reported each; repeated (item id, text) rows once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from deskdata.llm.text import ngrams, slices, words

SCHEMA = "doc_id long, item_id long, n_shared int, n_shingles int, containment double"
_CELLS = 1 << 20


class ItemIndex:
    """MinHash sketches of a block of items, by shingle width."""

    def __init__(self, items: list[Row], width: int, similarity: float):
        self.ids = [row["item_id"] for row in items]
        found = words(pa.array([row["text"] for row in items], pa.string()))
        lengths = np.diff(found.first)
        self.sets: dict[int, np.ndarray] = {}
        sketches: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for n in np.unique(np.minimum(lengths[lengths > 0], width)):
            runs, first = ngrams(found, int(n))
            for i in np.flatnonzero(np.minimum(lengths, width) == n):
                self.sets[i] = np.unique(runs[first[i] : first[i + 1]])
                size = len(self.sets[i])
                partition = 1 << (size - 1).bit_length()  # sizes up to this one share a sketch length
                kept = partition - int(np.ceil(similarity * partition - 1e-9)) + 1
                sketches[int(n)] += [(int(h), int(i)) for h in self.sets[i][:kept]]
        self.tables = {}
        for n, pairs in sketches.items():
            pairs.sort()
            keys = np.array([h for h, _ in pairs], np.uint64)
            cells = np.zeros(_CELLS, bool)
            cells[keys % np.uint64(_CELLS)] = True
            self.tables[n] = (keys, np.array([i for _, i in pairs]), cells)

    def candidates(self, runs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``runs`` that hit a sketch, and the items hit."""
        keys, items, cells = self.tables[n]
        at = np.flatnonzero(cells[runs % np.uint64(_CELLS)])
        low, high = np.searchsorted(keys, runs[at], "left"), np.searchsorted(keys, runs[at], "right")
        hits = np.repeat(np.arange(len(at)), high - low)
        nth = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        return at[hits], items[low[hits] + nth]


def _blocks(items: DataFrame, size: int) -> Iterator[list[Row]]:
    block: list[Row] = []
    held = 0
    for row in items.toLocalIterator():
        block.append(row)
        held += len(row["text"])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def _matches(batch: pa.RecordBatch, index: ItemIndex, similarity: float) -> Iterator[tuple[int, int, int]]:
    """Every row that holds an item of the index: (row, item, shingles shared), by exact containment."""
    found = words(batch["text"])
    for n in index.tables:
        runs, first = ngrams(found, n)
        at, hit = index.candidates(runs, n)
        docs = np.searchsorted(first, at, "right") - 1
        for d, i in sorted(set(zip(docs.tolist(), hit.tolist(), strict=True))):
            wanted = index.sets[i]
            shared = int(np.isin(wanted, runs[first[d] : first[d + 1]]).sum())
            if shared >= similarity * len(wanted) - 1e-9:
                yield d, i, shared


def _given(items: DataFrame) -> DataFrame:
    return items.select(F.col("item_id").cast("long"), "text").filter("length(text) > 0").distinct()


def find_items(
    documents: DataFrame, items: DataFrame, width: int = 5, similarity: float = 0.8, block_chars: int = 8_000_000
) -> DataFrame:
    """Every (document, item) where the document holds ``similarity`` of the item's shingles.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Items reach the tasks in blocks of ``block_chars`` characters; a
    larger collection takes one pass over the documents for each block.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    out = spark.createDataFrame([], SCHEMA)
    for block in _blocks(_given(items), block_chars):
        index = spark.sparkContext.broadcast(ItemIndex(block, width, similarity))

        def search(batches, index=index):
            own = index.value
            for batch in slices(batches):
                rows = [
                    (batch["doc_id"][d].as_py(), own.ids[i], shared, len(own.sets[i]), shared / len(own.sets[i]))
                    for d, i, shared in _matches(batch, own, similarity)
                ]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    ["doc_id", "item_id", "n_shared", "n_shingles", "containment"],
                )

        out = out.unionByName(texts.mapInArrow(search, SCHEMA))
    return out


def without_items(
    documents: DataFrame, items: DataFrame, width: int = 5, similarity: float = 0.8, block_chars: int = 8_000_000
) -> DataFrame:
    """The documents that hold no item, judged as in ``find_items`` but dropped in the same scan, whatever their ids.

    Each block of items is one more filter on what the blocks before it left.
    """
    for block in _blocks(_given(items), block_chars):
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(block, width, similarity))

        def clean(batches, index=index):
            for batch in slices(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[d for d, _, _ in _matches(batch, index.value, similarity)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
