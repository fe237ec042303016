"""Gradient-boosted decision trees for small tables of numeric features, in NumPy."""

from __future__ import annotations

import numpy as np


class Trees:
    """Binary classifier: a sum of shallow trees fitted to the logistic loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 24):
        self.rounds, self.depth, self.rate, self.cuts = rounds, depth, rate, cuts
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> "Trees":
        """``y`` holds 0 and 1, both at least once."""
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.cuts + 1)[1:-1])) for c in x.T]
        bins = [np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)]
        self.start = float(np.log(y.mean() / (1 - y.mean())))
        total = np.full(len(y), self.start)
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            feature, cut = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, np.inf)
            for level in range(self.depth):
                first, width = 2**level - 1, 2**level
                gain = np.zeros(width)
                for f, (b, e) in enumerate(zip(bins, edges, strict=True)):
                    n = len(e) + 1
                    sums = [np.bincount(node * n + b, v, width * n).reshape(width, n).cumsum(axis=1) for v in (slope, curve)]
                    (g, h), (all_g, all_h) = [s[:, :-1] for s in sums], [s[:, -1:] for s in sums]
                    won = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    for k in range(width):
                        if won.shape[1] and won[k].max() > gain[k] + 1e-9:
                            gain[k], feature[first + k], cut[first + k] = won[k].max(), f, e[won[k].argmax()]
                node = 2 * node + (x[np.arange(len(y)), feature[first + node]] > cut[first + node])
            leaf = np.bincount(node, slope, 2**self.depth) / (np.bincount(node, curve, 2**self.depth) + 1) * self.rate
            self.trees.append((feature, cut, leaf))
            total += leaf[node]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 per row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (x[rows, feature[at]] > cut[at])
            total += leaf[node]
        return 1 / (1 + np.exp(-total))
