"""Gradient-boosted decision trees for a binary label, on small NumPy tables."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete trees of one depth: level by level, the feature and threshold of every node, then leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.start)
        at_row = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < len(features):
                node = 2 * node + 1 + (rows[at_row, features[node]] > thresholds[node])
            out += leaves[node - len(features)]
        return out


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 5, rate: float = 0.2, penalty: float = 2.0, sample: float = 0.2) -> Trees:
    """Fit by Newton steps on the logistic loss.

    Splits are sought among quantiles of each feature, on a random ``sample`` of the rows for each tree.
    """
    random = np.random.default_rng(0)
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], 1)
    columns = binned + np.arange(width) * BINS
    inner, rate_of = 2**depth - 1, float(np.clip(labels.mean(), 1e-3, 1 - 1e-3))
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), np.log(rate_of / (1 - rate_of)))
    scores = np.full(n, out.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-scores))
        slope, curve = labels - chance, chance * (1 - chance)
        node, some = np.zeros(n, np.int64), np.flatnonzero(random.random(n) < sample)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cells = ((node[some] - first)[:, None] * width * BINS + columns[some]).ravel()
            slopes, curves = (
                np.bincount(cells, np.repeat(v[some], width), count * width * BINS).reshape(count, width, BINS).cumsum(2)
                for v in (slope, curve)
            )
            whole, mass = slopes[:, :1, -1:], curves[:, :1, -1:]
            gain = slopes**2 / (curves + penalty) + (whole - slopes) ** 2 / (mass - curves + penalty) - whole**2 / (mass + penalty)
            best = gain.reshape(count, -1).argmax(1)
            for k, (feature, cut) in enumerate(zip(best // BINS, best % BINS, strict=True)):
                if gain[k, feature, cut] > 1e-6 and cut < len(edges[feature]):
                    out.features[tree, first + k], out.thresholds[tree, first + k] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(n), out.features[tree, node]] > out.thresholds[tree, node])
        leaf = node - inner
        out.leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        scores += out.leaves[tree, leaf]
    return out
