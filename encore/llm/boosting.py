"""Gradient-boosted classification trees of fixed depth over binned features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH, ROUNDS, RATE, BINS, RIDGE = 4, 25, 0.4, 32, 1.0


@dataclass
class BoostedTrees:
    """Complete trees as arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""
    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    value: np.ndarray      # (trees, leaves)
    classes: int

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, classes: int) -> "BoostedTrees":
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)])
        score, trees = np.zeros((len(x), classes)), []
        for _ in range(ROUNDS):
            chance = softmax(score)
            for k in range(classes):
                slope = chance[:, k] - (y == k)
                feature, threshold, value, leaf = _tree(binned, edges, slope, chance[:, k] * (1 - chance[:, k]))
                trees.append((feature, threshold, value))
                score[:, k] += value[leaf]
        return cls(*(np.array(part) for part in zip(*trees)), classes)

    def chances(self, x: np.ndarray) -> np.ndarray:
        score, rows = np.zeros((len(x), self.classes)), np.arange(len(x))
        for t, (feature, threshold, value) in enumerate(zip(self.feature, self.threshold, self.value)):
            at = np.zeros(len(x), int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            score[:, t % self.classes] += value[at - len(feature)]
        return softmax(score)


def softmax(score: np.ndarray) -> np.ndarray:
    e = np.exp(score - score.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _tree(binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray):
    """One tree by greatest gain; also the leaf of each row."""
    inner = 2 ** DEPTH - 1
    feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
    at = np.zeros(len(binned), int)
    for level in range(DEPTH):
        width, first = 2 ** level, 2 ** level - 1
        gain = np.full(width, 1e-6)
        split = np.full(width, BINS)
        for f in range(binned.shape[1]):
            cell = (at - first) * BINS + binned[:, f]
            g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(axis=1)
            h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(axis=1)
            total_g, total_h = g[:, -1:], h[:, -1:]
            better = g ** 2 / (h + RIDGE) + (total_g - g) ** 2 / (total_h - h + RIDGE) - total_g ** 2 / (total_h + RIDGE)
            better = better[:, :len(edges[f])]
            if not better.shape[1]:
                continue
            best = better.argmax(axis=1)
            found = np.flatnonzero(better[np.arange(width), best] > gain)
            gain[found] = better[found, best[found]]
            feature[first + found], split[found] = f, best[found]
            threshold[first + found] = edges[f][best[found]]
        at = 2 * at + 1 + (binned[np.arange(len(at)), feature[at]] > split[at - first])
    leaf = at - inner
    g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
    return feature, threshold, -RATE * g / (h + RIDGE), leaf
