"""Words and shingles of Arrow text columns, as NumPy arrays.

A word is a maximal run of anything but the six ASCII white-space characters,
with A-Z lower-cased. Words are handled as 64-bit hashes, so no Python string
is made for them; two different words share a hash with odds of about one in
2**60. A shingle is a run of consecutive words, hashed in the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once. A longer single text is handled on its own.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _BASE
    return values ^ (values >> np.uint64(32))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``size`` bytes of ``column``, and one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts (with a final end). Null: empty."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; ``fold`` hashes A-Z as a-z."""
    global _powers, _inverses
    if len(_powers) < len(data) + 1:
        n = max(len(data) + 1, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, _BASE)]), dtype=np.uint64)
        _inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, inverse)]), dtype=np.uint64)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    values = (_FOLDED if fold else _BYTE)[data]
    values *= _powers[: len(data)]
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


class Words(NamedTuple):
    """Words of a batch of texts: text i has the words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def strings(self, at: np.ndarray) -> pa.Array:
        """The words at the given positions, as they stand in the texts."""
        lengths = self.ends[at] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(self.starts[at] - offsets[:-1], lengths) + np.arange(offsets[-1])
        return pa.StringArray.from_buffers(
            len(at), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(self.data[source]))
        )


def words(texts: pa.Array) -> Words:
    data, offsets = buffers(texts)
    space = _IS_SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] = space
    edge[offsets] = True
    edge[-1] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends, fold=True))


def ngrams(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and where each text's runs start (with a final end)."""
    lengths = np.diff(found.first)
    counts = np.maximum(lengths - width + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    n = max(len(found.hashes) - width + 1, 0)
    runs = np.full(n, np.uint64(width))
    for k in range(width):
        runs = runs * _BASE + found.hashes[k : k + n]
    if len(lengths) > 1 and n:
        keep = np.ones(n, bool)
        for k in range(1, width):  # runs that reach into the next text
            across = found.first[1:-1] - k
            across = across[(across >= 0) & (across < n)]
            keep[across] = False
        runs = runs[keep]
    return mix(runs[: first[-1]]), first


def shingle_sets(found: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and where each set starts (with a final end).

    A text of fewer words has its whole sequence as one shingle; a text without words has none.
    """
    runs, first = ngrams(found, width)
    lengths = np.diff(found.first)
    if (short := (lengths > 0) & (lengths < width)).any():
        extra = np.zeros(len(lengths), np.uint64)
        for n in np.unique(lengths[short]):
            of = np.flatnonzero(lengths == n)
            whole = np.full(len(of), np.uint64(n))
            for k in range(n):
                whole = whole * _BASE + found.hashes[found.first[of] + k]
            extra[of] = mix(whole)
        runs = np.insert(runs, first[:-1][short], extra[short])
        first = first + np.concatenate([[0], np.cumsum(short)])
    keep = np.ones(len(runs), bool)
    for a, b in zip(first[:-1], first[1:], strict=True):
        runs[a:b].sort()
    keep[1:] = runs[1:] != runs[:-1]
    keep[first[:-1][first[:-1] < len(runs)]] = True
    return runs[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
