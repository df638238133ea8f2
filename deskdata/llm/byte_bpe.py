"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut where the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

would cut them, but no regular expression runs. Every code point gets a class;
most boundaries follow from two neighbouring classes. Contractions ('s, 'll)
need state: each character is a transition function on four states, and since
functions compose associatively a doubling scan yields the state at every
character at once. Any three functions in a row forget where they began, so
two doubling steps are enough.

The slices between boundaries cover the text without gaps. Each distinct slice
is merged once and then remembered. Ids are stored as little-endian unsigned
32-bit integers, with their number per document, which is what decoding needs.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskdata.llm.text import buffers, ragged, slices, span_hashes
from deskdata.llm.token_cache import TokenCache

LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)  # BLANK: white space other than U+0020
_BLANKS = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: States: outside a contraction, one or two of its letters to come, and just after its last.
FREE, ONE, TWO, ENDED = range(4)


@lru_cache(1)
def _classes() -> np.ndarray:
    first = {"L": LETTER, "N": NUMBER}
    table = np.array([first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[_BLANKS] = BLANK
    table[32] = SPACE
    return table


@lru_cache(1)
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """The table of composed transition functions (earlier, later), and where each leads from FREE.

    Functions 0, 1 and 2 are those of a character that opens no contraction, one of one letter, one of two.
    """
    functions = [(opened, ENDED, ONE, opened) for opened in (FREE, ONE, TWO)]
    table: dict[tuple[int, int], int] = {}
    while len(table) < len(functions) ** 2:
        for a, f in enumerate(list(functions)):
            for b, g in enumerate(list(functions)):
                both = tuple(g[s] for s in f)
                if both not in functions:
                    functions.append(both)
                table[a, b] = functions.index(both)
    out = np.zeros((len(functions), len(functions)), np.uint8)
    for (a, b), c in table.items():
        out[a, b] = c
    return out, np.array([f[FREE] for f in functions], np.uint8)


def boundaries(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where slices start among the code points of several texts, which start at ``texts``."""
    n = len(points)
    kind = _classes()[points]
    fresh = np.zeros(n + 1, bool)  # the first code point of a text, and the end
    fresh[texts] = fresh[n] = True
    before = np.concatenate([[BLANK], kind[:-1]])
    before[fresh[:-1]] = BLANK

    opens = np.zeros(n, np.uint8)
    marks = np.flatnonzero((points == ord("'")) & (before != OTHER) & (before != SPACE))
    one, two = (np.where(marks + k < n, points[np.minimum(marks + k, n - 1)], 0) for k in (1, 2))
    one[fresh[marks + 1]] = 0
    two[fresh[np.minimum(marks + 2, n)]] = 0
    opens[marks[np.isin(one, [ord(c) for c in "stmd"])]] = 1
    pairs = (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))
    opens[marks[pairs]] = 2
    compose, leads = _compositions()
    scan = opens
    for step in (1, 2):
        scan = np.concatenate([scan[:step], compose[scan[:-step], scan[step:]]])
    state = np.concatenate([[FREE], leads[scan[:-1]]])  # before each character

    white = kind >= SPACE
    after = np.concatenate([white[1:], [True]]) | fresh[1:]
    word = (before != kind) & (before != SPACE) | (state == ENDED)
    start = np.where(white, (before < SPACE) | ~after, word) & (state != ONE) & (state != TWO)
    return np.flatnonzero(start | fresh[:-1])


class ByteBPE:
    """Encodes and decodes batches of texts by a file of ranks."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # slices are merged as they are: this pattern takes any text whole
        merging = tiktoken.Encoding("ranks", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.cache = TokenCache(lambda parts: [merging.encode_ordinary(part) for part in parts])
        pieces = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            pieces[rank] = token
        self.lengths = np.array([len(p) for p in pieces])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (with a final end)."""
        data, offsets = buffers(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.concatenate([np.flatnonzero((data & 0xC0) != 0x80), [len(data)]])
        cuts = boundaries(points, np.searchsorted(at, offsets[:-1]))
        edges = np.concatenate([at[cuts], [len(data)]])
        source = pa.py_buffer(np.ascontiguousarray(data))
        parts = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(edges.astype(np.int32)), source)
        ids, counts = self.cache.ids(span_hashes(data, edges[:-1], edges[1:]), lambda i: parts.take(pa.array(i)))
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(edges, offsets)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """The bytes of each text."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])[first]
        data = self.bytes[ragged(self.starts[ids], lengths)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


@lru_cache(1)
def loaded(ranks_file: str | None) -> ByteBPE:
    """The encoder of this process. Tasks use it one after the other, and forget their slices when they end."""
    return ByteBPE(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    ends = pa.py_buffer(first * values.itemsize)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, ends, pa.py_buffer(values)])


def encode_documents(
    documents: DataFrame, ranks_file: str | None = None, keep: list[str] | None = None, decoded: bool = False
) -> DataFrame:
    """The ``keep`` columns (by default ``doc_id``) of every document with ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned 32-bit little-endian integers. ``decoded`` adds the
    bytes that the ids stand for, in a column of that name. A null or empty
    text has no ids. ``ranks_file`` must be readable where tasks run; by
    default it is the 50k ranks in the folder TOKENIZER_DIR.
    """
    keep = keep or ["doc_id"]
    given = documents.select(*dict.fromkeys([*keep, "text"]))
    extra = [("n_tokens", T.LongType()), ("ids", T.BinaryType())] + [("decoded", T.BinaryType())] * decoded
    schema = T.StructType([given.schema[c] for c in keep] + [T.StructField(*field) for field in extra])

    def encode(batches):
        model = loaded(ranks_file)
        for batch in slices(batches):
            ids, first = model.encode(batch["text"])
            out = [pa.array(np.diff(first)), _binary(ids, first).cast(pa.binary())]
            if decoded:
                out.append(model.decode(ids, first).cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *out], schema.names)
        model.cache.forget()

    return given.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids`` as ``encode_documents`` stores them."""

    def decode(batches):
        model = loaded(ranks_file)
        for batch in slices(batches, "ids"):
            ids, offsets = buffers(batch["ids"].cast(pa.large_binary()))
            text = model.decode(np.ascontiguousarray(ids).view(np.uint32), offsets // 4)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], text.cast(pa.binary()).cast(pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")
