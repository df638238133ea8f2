"""Token shards as wavelet matrices.

A shard file holds the token ids of consecutive documents as one bit plane per
bit of an id, highest first; each plane is followed by the same ids stably
sorted by that bit. With a running count of ones per block (built when a file
is opened) every plane answers rank and select, and through them the file
answers for the token at a place, how often a token occurs before a place, and
where it occurs for the n-th time.

File format, little-endian: ``WVM1``, then documents, tokens and planes as
three uint64; zstd frames, each after its length as uint64: document ids
(int64, lowest for null), tokens per document (int64), and each plane, packed
from the lowest bit.

Executors share only what Spark writes, so a set of shards is a Parquet table
of file images, one per row.
"""

from __future__ import annotations

import os
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskdata.llm.text import Words, slices, span_hashes, words
from deskdata.llm.token_cache import TokenCache

_MAGIC = b"WVM1"
_NO_ID = np.iinfo(np.int64).min
_BLOCK = 512
_ALNUM = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
_MARK = np.array([33 <= c < 127 and not chr(c).isalnum() and chr(c) != "'" for c in range(256)])


class WaveletMatrix:
    """A sequence of ids as bit planes with rank and select."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.planes, self.size = planes, size
        self.zeros = [size - int(np.bitwise_count(p).sum()) for p in planes]
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes = []
        for level in reversed(range(max(1, int(ids.max()).bit_length()) if len(ids) else 1)):
            bits = (ids >> level & 1).astype(bool)
            planes.append(np.packbits(bits, bitorder="little"))
            ids = np.concatenate([ids[~bits], ids[bits]])
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.size, kind)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            bits = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            before = np.empty(self.size, kind)
            before[~bits] = ids[:zeros]
            before[bits] = ids[zeros:] | kind(1 << shift)
            ids = before
        return ids

    def _rank(self, level: int, at: int) -> int:
        """Ones before ``at``."""
        plane = self.planes[level]
        if level not in self._ones:
            padded = np.zeros(-(-len(plane) // (_BLOCK // 8)) * (_BLOCK // 8), np.uint8)
            padded[: len(plane)] = plane
            counts = np.bitwise_count(padded).reshape(-1, _BLOCK // 8).sum(1, dtype=np.int64)
            self._ones[level] = np.concatenate([[0], np.cumsum(counts)])
        block = at // _BLOCK
        rest = np.unpackbits(plane[block * _BLOCK // 8 : -(-at // 8)], bitorder="little")[: at - block * _BLOCK]
        return int(self._ones[level][block] + rest.sum())

    def access(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at >> 3] >> (at & 7) & 1)
            ones = self._rank(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _bits(self, token: int) -> list[int]:
        return [token >> k & 1 for k in reversed(range(len(self.planes)))]

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand after the last plane."""
        low = 0
        for level, bit in enumerate(self._bits(token)):
            a, b = self._rank(level, low), self._rank(level, end)
            low, end = (self.zeros[level] + a, self.zeros[level] + b) if bit else (low - a, end - b)
        return low, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token before ``end``."""
        if token >> len(self.planes):
            return 0
        low, high = self._range(token, self.size if end is None else end)
        return high - low

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The place of the ``nth`` (from 0) such bit: the last place with ``nth`` of them before it."""
        low, high = 0, self.size - 1
        while low < high:
            middle = (low + high + 1) // 2
            ones = self._rank(level, middle)
            low, high = (middle, high) if (ones if bit else middle - ones) <= nth else (low, middle - 1)
        return low

    def find(self, token: int, nth: int) -> int:
        """The place of the token's ``nth`` occurrence, from 0; -1 if there are fewer."""
        if nth >= self.count(token):
            return -1
        at = self._range(token, self.size)[0] + nth
        for level, bit in reversed(list(enumerate(self._bits(token)))):
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at


def to_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    matrix = WaveletMatrix.build(ids)
    packer = zstandard.ZstdCompressor(level=1)
    out = [_MAGIC, struct.pack("<3Q", len(doc_ids), matrix.size, len(matrix.planes))]
    for part in (doc_ids.astype("<i8"), counts.astype("<i8"), *matrix.planes):
        frame = packer.compress(part.tobytes())
        out += [struct.pack("<Q", len(frame)), frame]
    return b"".join(out)


def from_file(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, tokens per document and the matrix."""
    if content[:4] != _MAGIC:
        raise ValueError("not a shard file")
    _, size, planes = struct.unpack_from("<3Q", content, 4)
    at, parts, opener = 28, [], zstandard.ZstdDecompressor()
    for _ in range(planes + 2):
        (length,) = struct.unpack_from("<Q", content, at)
        parts.append(opener.decompress(content[at + 8 : at + 8 + length]))
        at += 8 + length
    matrix = WaveletMatrix([np.frombuffer(p, np.uint8) for p in parts[2:]], size)
    return np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], "<i8"), matrix


class WordEncoder:
    """Encodes batches of texts word by word with a tokenizer file.

    The tokenizer neither joins nor changes anything across white space, and it
    cuts a word between its last letter or digit and the punctuation behind it,
    so these parts are encoded once each and remembered.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(tokenizer_file)
        self.model.encode_special_tokens = True
        vocabulary = self.model.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.cache = TokenCache(self._encode)

    def _run(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, parts: list[str]) -> list[list[int]]:
        """Parts of letters only go through the tokenizer together: each is one word, closed by one id."""
        plain = [i for i, p in enumerate(parts) if p.isascii() and p.isalpha()]
        rest = [i for i, p in enumerate(parts) if not (p.isascii() and p.isalpha())]
        out: list[list[int]] = [[]] * len(parts)
        for i, ids in zip(rest, self._run([parts[i] for i in rest]), strict=True):
            out[i] = ids
        for at in range(0, len(plain), 10_000):
            some = plain[at : at + 10_000]
            (ids,) = self._run([" ".join(parts[i] for i in some)])
            ends = (np.flatnonzero(self.closes[ids]) + 1).tolist()
            for i, a, b in zip(some, [0, *ends], ends, strict=False):
                out[i] = ids[a:b]
        return out

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text's followed by ``end_id``, and how many each text has."""
        found = words(texts)
        mark = _MARK[found.data]
        last = np.maximum.accumulate(np.where(mark, 0, np.arange(1, len(mark) + 1))) if len(mark) else mark
        tail = last[found.ends - 1] if len(found.ends) else found.ends
        cut = (tail > found.starts) & (tail < found.ends)
        cut[cut] = _ALNUM[found.data[tail[cut] - 1]]
        where = np.flatnonzero(cut)
        starts, ends = np.insert(found.starts, where + 1, tail[where]), np.insert(found.ends, where, tail[where])
        first = found.first + np.concatenate([[0], np.cumsum(cut)])[found.first]
        parts = Words(found.data, starts, ends, first, span_hashes(found.data, starts, ends, fold=True))
        ids, lengths = self.cache.ids(parts.hashes, parts.strings)
        bounds = np.concatenate([[0], np.cumsum(lengths)])[first]
        return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1


@lru_cache(1)
def _loaded(tokenizer_file: str | None) -> WordEncoder:
    """The encoder of this process; tasks that run in it one after the other share what it remembers."""
    return WordEncoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def write_shards(
    documents: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 1, shard_tokens: int = 1_000_000
) -> None:
    """Encode every document in ascending ``doc_id`` order and write the shards to a new folder ``path``.

    A null or empty text is one end id; null ids come first. A shard closes
    with the document that brings it to ``shard_tokens``.
    """
    given = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = given.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def shards(batches):
        encoder = _loaded(tokenizer_file)
        part, before, held = TaskContext.get().partitionId(), 0, []

        def packed():
            doc_ids, counts, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            row = [[part], [before], [len(ids)], [to_file(doc_ids, counts, ids)]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(row, kinds, strict=True)], ["part", "before", "n_tokens", "content"]
            )

        for batch in slices(batches):
            ids, counts = encoder.encode(batch["text"], end_id)
            held.append((batch["doc_id"].fill_null(_NO_ID).to_numpy(), counts, ids.astype(np.uint16 if ids.max() < 1 << 16 else np.uint32)))
            if (size := sum(len(x[2]) for x in held)) >= shard_tokens:
                yield packed()
                before, held = before + size, []
        if held:
            yield packed()

    ordered.mapInArrow(shards, "part int, before long, n_tokens long, content binary").write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    starts, total = {}, 0
    for part, tokens in sorted(map(tuple, files.groupBy("part").agg(F.sum("n_tokens")).collect())):  # one row per partition
        starts[part], total = total, total + tokens

    def read(batches):
        for batch in batches:
            for part, before, content in zip(*(batch[c] for c in ("part", "before", "content")), strict=True):
                doc_ids, counts, matrix = from_file(content.as_py())
                data = memoryview(matrix.ids().astype("<u4")).cast("B")
                ends = np.cumsum(counts)
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                first = starts[part.as_py()] + before.as_py() + ends - counts
                ids = pa.array(doc_ids, mask=doc_ids == _NO_ID)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(first), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.select("part", "before", "content").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
