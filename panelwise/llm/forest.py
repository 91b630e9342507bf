"""A random forest for two classes, in numpy."""

from __future__ import annotations

import numpy as np


class RandomForest:
    """Trees over random samples of rows and features; the score is the mean share of positives in the leaves."""

    def __init__(self, trees: int = 40, depth: int = 8, seed: int = 0):
        self.trees, self.depth, self.rng, self.roots = trees, depth, np.random.default_rng(seed), []

    def fit(self, x: np.ndarray, y: np.ndarray) -> RandomForest:
        for _ in range(self.trees):
            rows = self.rng.integers(0, len(x), len(x))
            self.roots.append(self._grow(x[rows], y[rows].astype(float), self.depth))
        return self

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int):
        if not depth or len(y) < 4 or y.min() == y.max():
            return float(y.mean())
        best = (y.var() * len(y) - 1e-9, None, None)
        for feature in self.rng.choice(x.shape[1], max(1, int(np.sqrt(x.shape[1])) + 1), replace=False):
            for cut in np.unique(np.quantile(x[:, feature], (0.1, 0.25, 0.4, 0.5, 0.6, 0.75, 0.9))):
                left = x[:, feature] <= cut
                if 0 < left.sum() < len(y):
                    impurity = y[left].var() * left.sum() + y[~left].var() * (~left).sum()
                    if impurity < best[0]:
                        best = (impurity, feature, cut)
        if best[1] is None:
            return float(y.mean())
        left = x[:, best[1]] <= best[2]
        return (best[1], best[2], self._grow(x[left], y[left], depth - 1), self._grow(x[~left], y[~left], depth - 1))

    def scores(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))

        def descend(node, rows):
            if isinstance(node, float):
                out[rows] += node / self.trees
            elif len(rows):
                left = x[rows, node[0]] <= node[1]
                descend(node[2], rows[left])
                descend(node[3], rows[~left])

        for root in self.roots:
            descend(root, np.arange(len(x)))
        return out
