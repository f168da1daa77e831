"""Small gradient-boosted trees for two classes: trained on a bounded table, applied to whole batches in tasks."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting of depth-limited trees; every tree is complete, so applying one is a few array lookups."""

    def __init__(self, trees: int = 100, depth: int = 4, rate: float = 0.2, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, x.T)], axis=1)
        score = np.zeros(len(y))
        self.features, self.bounds, self.leaves = [], [], []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p) + 1e-6
            node = np.zeros(len(y), int)
            feature, bound = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
            for at in range(len(feature)):
                rows = np.flatnonzero(node == at)
                feature[at], split = self._best(binned[rows], gradient[rows], weight[rows])
                goes_right = binned[rows, feature[at]] > split
                bound[at] = self.cuts[feature[at]][split] if split < len(self.cuts[feature[at]]) else np.inf
                node[rows] = 2 * at + 1 + goes_right
            leaf = node - len(feature)
            size = 2**self.depth
            value = self.rate * np.bincount(leaf, gradient, size) / (np.bincount(leaf, weight, size) + 1.0)
            score += value[leaf]
            self.features.append(feature), self.bounds.append(bound), self.leaves.append(value)
        return self

    def _best(self, binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
        """The feature and bin after which a split helps most; a bin beyond all values means no split."""
        best = (1e-9, 0, self.bins)
        whole = gradient.sum() ** 2 / (weight.sum() + 1.0)
        for f in range(binned.shape[1]):
            g, w = (np.cumsum(np.bincount(binned[:, f], v, self.bins)) for v in (gradient, weight))
            gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - whole
            at = int(np.argmax(gain[:-1]))
            best = max(best, (gain[at], f, at))
        return best[1], best[2]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class per row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, bound, leaves in zip(self.features, self.bounds, self.leaves):
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += leaves[node - len(feature)]
        return total
