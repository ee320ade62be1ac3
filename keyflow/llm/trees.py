"""Gradient-boosted trees on binned features, kept as flat arrays for vectorised use."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees are full binary trees of the same depth: the children of node i are
    2i + 1 and 2i + 2. A row goes right where its value exceeds the node's threshold."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``values``."""
        total = np.full(len(values), self.start)
        rows, inner = np.arange(len(values)), self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(values), np.int64)
            for _ in range(int(np.log2(inner + 1))):
                node = 2 * node + 1 + (values[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
        rate: float = 0.15, min_rows: float = 10, ridge: float = 1.0) -> Trees:
    """Fit by Newton steps on the logistic loss; each level's best splits come from one
    histogram of gradients over (node, feature, bin). Without rows every score is 0.5, and
    with a single label it is near that label."""
    count, width = values.shape
    inner = 2**depth - 1
    rate_one = (labels.sum() + 1) / (count + 2)
    model = Trees(float(np.log(rate_one / (1 - rate_one))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if count < 2 * min_rows:
        return model
    cuts = np.quantile(values, np.arange(1, bins) / bins, axis=0).T
    binned = np.stack([np.searchsorted(cuts[f], values[:, f]) for f in range(width)], axis=1)
    cells = binned + np.arange(width) * bins
    total = np.full(count, model.start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            g, h, n = (np.bincount(at, np.repeat(w, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(2)
                       for w in (slope, bend, np.ones(count)))
            all_g, all_h, all_n = g[..., -1:], h[..., -1:], n[..., -1:]
            gain = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(n < min_rows) | (all_n - n < min_rows)] = 0
            gain = gain[..., :-1].reshape(nodes, -1)
            best = gain.argmax(1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            splits = gain[np.arange(nodes), best] > 1e-6
            model.features[tree, first:first + nodes] = feature
            model.thresholds[tree, first:first + nodes] = np.where(splits, cuts[feature, cut], np.inf)
            own = node - first
            right = splits[own] & (binned[np.arange(count), feature[own]] > cut[own])
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        model.leaves[tree] = rate * g / (h + ridge)
        total += model.leaves[tree][leaf]
    return model
