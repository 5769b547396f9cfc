"""Gradient-boosted decision trees for two classes, on numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of equal depth: node k has children 2k + 1 and 2k + 2."""

    features: np.ndarray    # trees x inner nodes
    thresholds: np.ndarray  # a row goes right if its value is above
    values: np.ndarray      # trees x leaves
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, features[node]] > thresholds[node])
            total += values[node - inner]
        return total


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4,
                      rate: float = 0.3, bins: int = 32, smooth: float = 1.0) -> BoostedTrees:
    """Fit to ``labels`` 0 or 1 by second-order steps on the logistic loss."""
    width = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], 1)
    inner = (1 << depth) - 1
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    made = [np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
            np.zeros((trees, inner + 1))]
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first = (1 << level) - 1
            at, count = node - first, 1 << level
            best = np.full(count, 1e-9)
            for f in range(width):
                key = at * bins + binned[:, f]
                g = np.bincount(key, slope, count * bins).reshape(count, bins).cumsum(1)
                h = np.bincount(key, curve, count * bins).reshape(count, bins).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + smooth) + (g_all - g)**2 / (h_all - h + smooth)
                        - g_all**2 / (h_all + smooth))[:, :len(cuts[f])]
                if not gain.shape[1]:
                    continue
                where = gain.argmax(1)
                most = gain[np.arange(count), where]
                for k in np.flatnonzero(most > best):
                    best[k] = most[k]
                    made[0][tree, first + k] = f
                    made[1][tree, first + k] = cuts[f][where[k]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), made[0][tree, node]]
                                   > made[1][tree, node])
        leaf = node - inner
        made[2][tree] = rate * (np.bincount(leaf, slope, inner + 1)
                                / (np.bincount(leaf, curve, inner + 1) + smooth))
        score += made[2][tree][leaf]
    return BoostedTrees(*made, base)
