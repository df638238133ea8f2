"""Document likelihood under a subword lattice.

An existing subword vocabulary spans a lattice over each word: every way to
cut it into pieces is a path, weighted by the pieces' unigram probabilities. A
forward recursion in log space sums over all paths, so a word's probability is
marginal over its segmentations. Pieces never cross white space and a word's
first piece carries its leading blank, so a document's probability is the
product over its words and the end of the text.

The vocabulary's own scores rank its pieces; they start the probabilities,
which expectation-maximisation then fits to the distinct words of the training
documents. Every byte is a piece, so any text has a probability. A word seen
in training has one more path, the whole word: its discounted frequency. What
the discounts free is the weight of the paths through pieces.

Words are counted per block of documents, then over all blocks; only the
distinct words of a block are looked up, never each occurrence.
"""

from __future__ import annotations

import os
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskdata.config import fresh_dir
from deskdata.llm.text import buffers, slices, span_hashes, words

#: Text bytes whose words are counted together.
BLOCK_BYTES = 32 << 20
#: Taken from the count of each training word, for words not seen yet.
DISCOUNT = 0.7
_SLOTS = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Lattice:
    """Pieces (bytes, a leading blank for the start of a word) with log-probabilities."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.pieces, self.scores = pieces, scores
        lengths = np.array([len(p) for p in pieces])
        stops = np.cumsum(lengths)
        hashes = span_hashes(np.frombuffer(b"".join(pieces), np.uint8), stops - lengths, stops)
        self.lengths = np.unique(lengths).tolist()
        self.tables = []  # pieces whose slot is taken go to a further table
        left = np.arange(len(pieces))
        while len(left):
            shift = np.uint64(44 - 8 * len(self.tables))
            slots = (hashes[left] >> shift) % np.uint64(_SLOTS)
            _, first = np.unique(slots, return_index=True)
            table = np.full(_SLOTS, -1, np.int32)
            table[slots[first]] = left[first]
            self.tables.append((shift, table))
            left = np.delete(left, first)
        self.hashes = hashes

    @classmethod
    def load(cls, model_file: str) -> Lattice:
        """The pieces of a SentencePiece model, their probability falling with their rank in it."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ranked = sorted(range(model.get_piece_size()), key=lambda i: (-model.get_score(i), i))
        found = {}
        for i in ranked:
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            usable = piece and b" " not in piece[1:] and piece == piece.lower()
            if usable and not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                found.setdefault(piece, len(found))
        for byte in range(256):
            found.setdefault(bytes([byte]), len(found))
        weights = 1 / (np.arange(len(found)) + 10.0)
        return cls(list(found), np.log(weights / weights.sum()))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece with each hash, or the number of pieces."""
        out = np.full(len(hashes), len(self.pieces), np.int32)
        for shift, table in self.tables:
            piece = table[(hashes >> shift) % np.uint64(_SLOTS)]
            hit = (piece >= 0) & (self.hashes[piece] == hashes)
            out[hit] = piece[hit]
        return out

    def _by_length(self, strings: pa.Array):
        """Words of one length at a time: their places, and per piece length the piece at each start."""
        data, offsets = buffers(strings)
        sizes = np.diff(offsets)
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            n = int(sizes[group[0]]) + 1 if len(group) else 0
            step = max(1, 400_000 // max(n, 1))
            for at in range(0, len(group), step):
                some = group[at : at + step]
                rows = np.full((len(some), n), 32, np.uint8)
                rows[:, 1:] = _LOWER[data[offsets[some][:, None] + np.arange(n - 1)]]
                flat, pieces = rows.ravel(), {}
                for length in self.lengths:
                    if length <= n:
                        starts = (np.arange(len(some))[:, None] * n + np.arange(n - length + 1)).ravel()
                        found = self._find(span_hashes(flat, starts, starts + length)).reshape(len(some), -1)
                        if (found < len(self.pieces)).any():
                            pieces[length] = found.T
                yield some, n, pieces

    @staticmethod
    def _sum(terms: list[np.ndarray]) -> np.ndarray:
        if len(terms) == 1:
            return terms[0]
        terms = np.stack(terms)
        top = terms.max(0)
        return top + np.log(np.exp(terms - top).sum(0))

    def log_probabilities(self, strings: pa.Array) -> np.ndarray:
        """Each word's log-probability, marginal over its segmentations."""
        scores = np.append(self.scores, -1e30)
        out = np.empty(len(strings))
        for some, n, pieces in self._by_length(strings):
            forward = [np.zeros(len(some))]
            for at in range(1, n + 1):
                forward.append(self._sum([forward[at - k] + scores[p[at - k]] for k, p in pieces.items() if k <= at]))
            out[some] = forward[n]
        return out

    def expected_counts(self, strings: pa.Array, times: np.ndarray) -> np.ndarray:
        """How often each piece is used by words that occur ``times`` times, on average over all segmentations."""
        scores = np.append(self.scores, -1e30)
        out = np.zeros(len(scores))
        for some, n, pieces in self._by_length(strings):
            forward, backward = [np.zeros(len(some))], [np.zeros(len(some))]
            for at in range(1, n + 1):
                forward.append(self._sum([forward[at - k] + scores[p[at - k]] for k, p in pieces.items() if k <= at]))
            for at in range(1, n + 1):
                backward.append(self._sum([backward[at - k] + scores[p[n - at]] for k, p in pieces.items() if k <= at]))
            for k, p in pieces.items():
                for at in range(n - k + 1):
                    share = np.exp(forward[at] + scores[p[at]] + backward[n - at - k] - forward[n]) * times[some]
                    out += np.bincount(p[at], share, minlength=len(out))
        return out[:-1]


def _refined(lattice: Lattice, vocabulary: DataFrame) -> Lattice:
    """One step of expectation-maximisation over all distinct training words."""

    def expect(batches):
        total = np.zeros(len(lattice.pieces))
        for batch in batches:
            total += lattice.expected_counts(batch["word"], np.ones(batch.num_rows))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["piece", "used"])

    counts = np.full(len(lattice.pieces), 0.1)
    used = vocabulary.filter("times > 0").mapInArrow(expect, "piece long, used double").groupBy("piece").agg(F.sum("used"))
    for piece, times in used.collect():  # one row per piece of the vocabulary at most
        counts[piece] += times
    return Lattice(lattice.pieces, np.log(counts / counts.sum()))


def _blocks(batches):
    """Per block: its documents as word codes, and its distinct words with their training counts."""
    part, held = TaskContext.get().partitionId() << 32, 0
    for block in slices(batches, size=BLOCK_BYTES):
        hashes, counts, kept = [], [], []
        for piece in slices([block]):
            found = words(piece["text"])
            own, first = np.unique(found.hashes, return_index=True)
            kept.append((own, found.strings(first)))
            hashes.append(found.hashes)
            counts.append(np.diff(found.first))
        counts, hashes = np.concatenate(counts), pa.array(np.concatenate(hashes).view(np.int64)).dictionary_encode()
        codes, own = hashes.indices.to_numpy(), hashes.dictionary.to_numpy().view(np.uint64)
        known, first = np.unique(np.concatenate([k for k, _ in kept]), return_index=True)
        strings = pc.ascii_lower(pa.concat_arrays([s for _, s in kept])).take(pa.array(first[np.searchsorted(known, own)]))
        trained = np.repeat(block["train"].to_numpy(zero_copy_only=False), counts)
        times = np.bincount(codes[trained], minlength=len(own))
        lists = [
            pa.array([v], pa.list_(t))
            for v, t in ((block["doc_id"], pa.int64()), (counts, pa.int64()), (strings, pa.string()), (times, pa.int64()))
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([part + held]), *lists, pa.array([codes.astype("<i4").tobytes()])],
            ["block", "doc_ids", "sizes", "words", "times", "codes"],
        )
        held += 1


def score_documents(documents: DataFrame, train, model_file: str | None = None, steps: int = 2) -> DataFrame:
    """Per document: word statistics and log10-probabilities.

    ``train`` is a boolean column over ``documents`` that marks those to learn
    from. Returns ``doc_id``; ``n_tokens`` (words and the end of the text);
    ``n_known`` (those seen in training); ``train_tokens``; ``base_score``
    under add-one smoothed token frequencies; and ``score`` under the lattice.
    A null or empty text is an end alone. ``model_file`` is a SentencePiece
    model, by default the 32k one in the folder TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    path = fresh_dir(spark, "word-blocks")
    given = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    schema = "block long, doc_ids array<long>, sizes array<long>, words array<string>, times array<long>, codes binary"
    given.mapInArrow(_blocks, schema).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")

    counted = blocks.select(F.explode(F.arrays_zip("words", "times")).alias("w")).select("w.words", "w.times")
    counted = counted.groupBy(F.col("words").alias("word")).agg(F.sum("times").alias("times"))
    counted.write.option("compression", "zstd").parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    texts = given.filter("train").count()
    seen = vocabulary.filter("times > 0").agg(F.count("*"), F.sum("times")).first()
    total, distinct = (seen[1] or 0) + texts, seen[0] + (texts > 0)

    lattice = Lattice.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for _ in range(steps):
        lattice = _refined(lattice, vocabulary)

    def judge(batches):
        for batch in batches:
            times = batch["times"].to_numpy()
            whole = np.full(len(times), -np.inf)  # only a training word has this path
            whole[times > 0] = np.log(times[times > 0] - DISCOUNT) - log(total + 1)
            pieces = lattice.log_probabilities(batch["word"]) + log(DISCOUNT * (distinct - (texts > 0)) + 0.5) - log(total + 1)
            scores = np.logaddexp(whole, pieces)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["times"], pa.array(scores)], ["word", "times", "score"])

    judged = vocabulary.mapInArrow(judge, "word string, times long, score double")
    wanted = blocks.select(F.col("block").alias("of"), F.posexplode("words").alias("code", "word"))
    wanted = wanted.join(judged, "word").select("of", "code", "times", "score")
    least = log(total + distinct + 1)

    def score(texts_of: pa.Table, found: pa.Table) -> pa.Table:
        codes = np.frombuffer(texts_of["codes"][0].as_py(), "<i4")
        sizes = texts_of["sizes"].combine_chunks().flatten().to_numpy()
        times, scores = np.zeros(found.num_rows, np.int64), np.zeros(found.num_rows)
        times[found["code"].to_numpy()] = found["times"].to_numpy()
        scores[found["code"].to_numpy()] = found["score"].to_numpy()
        first = np.concatenate([[0], np.cumsum(sizes)])

        def per_text(values):
            sums = np.concatenate([[0], np.cumsum(values[codes])])
            return sums[first[1:]] - sums[first[:-1]]

        base = per_text(np.log(times + 1.0) - least) + log(texts + 1) - least
        return pa.table({
            "doc_id": texts_of["doc_ids"].combine_chunks().flatten(),
            "n_tokens": sizes + 1,
            "n_known": per_text((times > 0).astype(np.int64)) + (texts > 0),
            "train_tokens": np.full(len(sizes), total),
            "base_score": base / log(10),
            "score": (per_text(scores) + log(texts + 0.5) - log(total + 1)) / log(10),
        })

    columns = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    sides = blocks.select("block", "doc_ids", "sizes", "codes").groupBy("block"), wanted.groupBy("of")
    return sides[0].cogroup(sides[1]).applyInArrow(score, columns)
