"""Gradient-boosted decision trees for yes/no labels, in numpy.

All trees are complete and of one depth, so that a whole table of rows descends
them level by level without branching.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 4
_BINS = 32


@dataclass(frozen=True)
class Forest:
    """``features`` and ``cuts`` per inner node and ``leaves`` per leaf, one row per tree."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out, each = np.full(len(rows), self.base), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[each, features[at]] > cuts[at])
            out += leaves[at - len(features)]
        return out


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 50, rate: float = 0.2, ridge: float = 5.0) -> Forest:
    """Boost ``trees`` trees on the logistic loss, with cuts at quantiles of each feature."""
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, j], rows[:, j], side="left") for j in range(width)], axis=1)
    share = np.clip(labels.mean(), 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    odds, inner, grown = np.full(n, base), 2 ** DEPTH - 1, []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend = labels - p, p * (1 - p)
        features, cuts, at = np.zeros(inner, int), np.zeros(inner), np.zeros(n, int)
        for level in range(DEPTH):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((at - first)[:, None] * width + np.arange(width)) * _BINS + bins
            total = [np.bincount(cell.ravel(), np.repeat(v, width), count * width * _BINS).reshape(count, width, _BINS)
                     for v in (slope, bend)]
            g, h = [t.cumsum(axis=2) for t in total]
            gain = g ** 2 / (h + ridge) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + ridge)
            best = gain[..., :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, _BINS - 1)
            features[first:first + count], cuts[first:first + count] = feature, edges[cut, feature]
            at = 2 * at + 1 + (rows[np.arange(n), features[at]] > cuts[at])
        leaf = at - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        odds += leaves[leaf]
        grown.append((features, cuts, leaves))
    return Forest(base, *map(np.array, zip(*grown)))
