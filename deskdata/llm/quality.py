"""Quality scores learned from pairwise preferences (Bradley-Terry).

Each document has a latent score, linear in features of its text; the odds
that one document is preferred to another are the exponential of the
difference of their scores. Every pair of a good and a bad labelled document
gives a preference, and the weights minimise the logistic loss on their feature
differences. The documents are then split at the score that agrees best with
the labels.

A pair's loss depends on the two scores alone, so the pairs are never listed:
each Newton step counts the scores of both labels on a fine grid, works out what
a score meets among the other label's, and sums that over the documents.

Features are shares of character classes, word lengths and repetition, so any
text has them; null and empty texts have the features of an empty text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskdata.llm.text import buffers, ngrams, slices, words
from deskdata.operators.reuse import materialize

_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"-()", "!?", "|<>[]{}=_/\\", "@#$%^&*~+"]
_KIND = np.full(256, len(_CLASSES))
for _i, _chars in enumerate(_CLASSES):
    _KIND[[ord(c) for c in _chars]] = _i
#: The grid of scores: steps of 1/64 up to 64 on either side; scores beyond count at its ends.
_STEPS, _REACH = 64, 64
_CELLS = 2 * _STEPS * _REACH + 1
#: Grid cells in one coarse cell, by which feature sums are kept.
_COARSE = 32


def _distinct_share(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The share of distinct values in each text (1 for none)."""
    own = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    pairs = np.sort((values & np.uint64((1 << 40) - 1)) | (own << np.uint64(40)))
    new = np.diff(pairs, prepend=~pairs[:1]) != 0
    counts = np.bincount((pairs[new] >> np.uint64(40)).astype(np.int64), minlength=len(first) - 1)
    return np.where(np.diff(first) > 0, counts / np.maximum(np.diff(first), 1), 1.0)


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text."""
    data, offsets = buffers(texts)
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    own = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(own * (len(_CLASSES) + 1) + _KIND[data], minlength=n * (len(_CLASSES) + 1)).reshape(n, -1)
    shares = kinds / np.maximum(sizes, 1)[:, None]
    found = words(texts)
    counts = np.diff(found.first)
    runs, first = ngrams(found, 3)
    rest = [
        np.log1p(counts),
        np.log1p(sizes / np.maximum(counts, 1)),
        _distinct_share(found.hashes, found.first),
        _distinct_share(runs, first),
    ]
    return np.column_stack([np.sqrt(shares), shares, *rest])


def _cells(scores: np.ndarray) -> np.ndarray:
    """The grid cell of each score."""
    return np.rint((np.clip(scores, -_REACH, _REACH) + _REACH) * _STEPS).astype(np.int64)


def _met(counts: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each cell, the sum over all cells of their ``counts`` times the ``weight`` of the difference (own less other)."""
    size = 1 << (len(counts) + len(weight)).bit_length()
    spread = np.fft.irfft(np.fft.rfft(counts, size, axis=0) * np.fft.rfft(weight, size).reshape(-1, *[1] * (counts.ndim - 1)), size, axis=0)
    return spread[len(counts) - 1 : 2 * len(counts) - 1]


def _chance(cells: int, step: float) -> np.ndarray:
    """The chance that the preferred one loses, by the difference of scores, over all differences of ``cells`` cells."""
    return 1 / (1 + np.exp(np.clip(np.arange(1 - cells, cells) * step, -40, 40)))


def _summed(examples: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(good, features)``, a vector, over all examples."""

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                part = measure(batch["label"].to_numpy(zero_copy_only=False) == 1, rows)
                total = part if total is None else total + part
        if total is not None:
            at = np.flatnonzero(total)
            at = np.union1d(at, [len(total) - 1])  # the last one tells the length
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].astype(float))], ["at", "value"])

    found = examples.mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(int(found["at"].max()) + 1 if len(found) else 0)
    out[found["at"].to_numpy(np.int64)] = found["value"]
    return out


def _spread(examples: DataFrame, center: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bad and how many good examples have a score in each cell."""

    def count(good, rows):
        return np.bincount(_cells((rows - center) / scale @ weights) + good * _CELLS, minlength=2 * _CELLS)

    counts = _summed(examples, count)
    return counts[:_CELLS], counts[_CELLS:]


def fit_preferences(examples: DataFrame, center: np.ndarray, scale: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights under which good examples beat bad ones, from all pairs of them, by Newton's method."""
    width, coarse = len(center), _CELLS // _COARSE + 1
    lose, lose_coarse = _chance(_CELLS, 1 / _STEPS), _chance(coarse, _COARSE / _STEPS)
    weights = np.zeros(width)
    for _ in range(25):
        bad, good = _spread(examples, center, scale, weights)
        pairs = bad.sum() * good.sum()
        # by label and cell: the sums of the loss's slope and curve over all examples of the other label
        slopes = np.stack([_met(good, lose[::-1]), _met(bad, lose)]) / pairs
        curves = np.stack([_met(n, lose * (1 - lose)) for n in (good, bad)]) / pairs

        def measure(good, rows, weights=weights, slopes=slopes, curves=curves):
            rows = (rows - center) / scale
            at, label = _cells(rows @ weights), good.astype(np.int64)
            slope = np.where(good, 1, -1) * slopes[label, at] @ rows
            curve = (rows * curves[label, at][:, None]).T @ rows
            cells = ((at // _COARSE + label * coarse)[:, None] * width + np.arange(width)).ravel()
            return np.concatenate([slope, curve.ravel(), np.bincount(cells, rows.ravel(), 2 * coarse * width), [1]])

        sums = _summed(examples, measure)
        slope, curve = sums[:width] - penalty * weights, sums[width : width + width**2].reshape(width, width)
        of_bad, of_good = sums[width + width**2 : -1].reshape(2, coarse, width)
        crossed = of_good.T @ _met(of_bad, lose_coarse * (1 - lose_coarse)) / pairs
        step = np.linalg.solve(curve - crossed - crossed.T + penalty * np.eye(width), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def score_quality(documents: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (by default ``doc_id``) of every document, with its ``score`` between 0 and 1.

    A score of 0.5 or more is above the chosen split. ``labels`` has ``doc_id``
    and ``label`` (1: good), and all labelled documents are learned from; of a
    document labelled both ways, label 1 counts. Without examples of both,
    every score is the one label's.
    """
    keep = keep or ["doc_id"]

    def describe(batches):
        for batch in slices(batches):
            rows = features(batch["text"])
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "features"])

    texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    described = texts.mapInArrow(describe, texts.select("doc_id", F.array(F.lit(0.0)).alias("features")).schema)
    known = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    examples = materialize(described.join(known, "doc_id").select("label", "features"))
    given = documents.select(*dict.fromkeys([*keep, "text"]))
    moments = _summed(examples, lambda good, rows: np.concatenate([rows.sum(0), (rows**2).sum(0), [good.sum(), len(rows)]]))
    total, liked = (moments[-1], moments[-2]) if len(moments) else (0, 0)
    if liked in (0, total):
        return given.select(*keep, F.lit(float(liked > 0)).alias("score"))
    center, squares = moments[:-2].reshape(2, -1) / total
    scale = np.sqrt(np.maximum(squares - center**2, 0)) + 1e-6
    weights = fit_preferences(examples, center, scale)
    bad, good = _spread(examples, center, scale, weights)
    # One label may be much rarer than the other, so both count alike.
    agree = np.cumsum(bad) / bad.sum() - np.cumsum(good) / good.sum()
    threshold = (np.flatnonzero(agree >= agree.max() - 1e-12).mean() + 0.5) / _STEPS - _REACH

    def score(batches, keep=keep):
        for batch in slices(batches):
            latent = ((features(batch["text"]) - center) / scale) @ weights - threshold
            values = 1 / (1 + np.exp(-np.clip(latent, -40, 40)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(values)], [*keep, "score"])

    return given.mapInArrow(score, given.select(*keep).withColumn("score", F.lit(0.0)).schema)
