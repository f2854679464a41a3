"""Gradient-boosted decision trees for small numeric feature tables, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of fixed depth, each fitted to what the ones before it left of the log-loss."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3):
        self.trees, self.depth, self.rate = trees, depth, rate
        self._fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from one row of ``x`` and one 0 or 1 of ``y`` per example."""
        total = np.zeros(len(y))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, 17)[1:-1])) for c in x.T]
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-total))
            slope, curve = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            feature, cut = np.zeros(2 ** self.depth, np.int64), np.full(2 ** self.depth, np.inf)
            for level in range(self.depth):
                for own in range(2 ** level, 2 ** (level + 1)):
                    at = np.flatnonzero(node == own - 2 ** level)
                    if len(at):
                        feature[own], cut[own] = self._split(x[at], slope[at], curve[at], cuts)
                place = node + 2 ** level
                node = 2 * node + (x[np.arange(len(y)), feature[place]] > cut[place])
            leaves = np.bincount(node, slope, 2 ** self.depth) / (np.bincount(node, curve, 2 ** self.depth) + 1)
            self._fitted.append((feature, cut, self.rate * leaves))
            total += self.rate * leaves[node]
        return self

    @staticmethod
    def _split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float]:
        best = (1e-9, 0, np.inf)
        whole = slope.sum() ** 2 / (curve.sum() + 1)
        for k, places in enumerate(cuts):
            right = x[:, k, None] > places
            s, c = slope @ right, curve @ right
            gain = s ** 2 / (c + 1) + (slope.sum() - s) ** 2 / (curve.sum() - c + 1) - whole
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), k, places[gain.argmax()])
        return best[1:]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of a 1 for each row."""
        total = np.zeros(len(x))
        for feature, cut, leaves in self._fitted:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                place = node + 2 ** level
                node = 2 * node + (x[np.arange(len(x)), feature[place]] > cut[place])
            total += leaves[node]
        return 1 / (1 + np.exp(-total))
