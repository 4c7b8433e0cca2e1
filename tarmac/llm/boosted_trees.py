"""Gradient-boosted regression trees on a small table of features, with monotonic constraints.

Training works on binned columns and runs where the (bounded) sample is; a fitted forest is
a set of flat numpy arrays, so scoring moves all rows down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """Complete binary trees: node ``i`` has children ``2i+1`` and ``2i+2``.

    ``feature`` and ``threshold`` are (trees, inner nodes); ``value`` is (trees, leaves).
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < inner:  # every row is on the same level
                right = x[rows, feature[node]] > threshold[node]
                node = 2 * node + 1 + right
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3,
        rate: float = 0.2, ridge: float = 5.0) -> Forest:
    """Fit to 0/1 labels with the logistic loss.

    ``monotone`` has -1, 0 or 1 for each feature: a higher value may only lower the score, is
    free, or may only raise it.  With no rows, or one class only, the forest is the prior.
    """
    n, width = x.shape
    prior = (y.sum() + 1) / (n + 2)
    inner, leaves = 2 ** depth - 1, 2 ** depth
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    base = float(np.log(prior / (1 - prior)))
    if n == 0 or y.min() == y.max():
        return Forest(base, feature, threshold, value)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1]))
             for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    signs = np.asarray(monotone)
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            mine = np.flatnonzero(node == i)
            low, high = bounds[i]
            split = _best_split(binned[mine], grad[mine], hess[mine], edges, signs, ridge, low, high)
            if split is None:  # all rows go left
                bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
                node[mine] = 2 * i + 1
                continue
            f, cut, left, right = split
            feature[t, i], threshold[t, i] = f, edges[f][cut]
            node[mine] = 2 * i + 1 + (binned[mine, f] > cut)
            middle = (left + right) / 2
            bounds[2 * i + 1] = (low, middle) if signs[f] > 0 else (middle, high) if signs[f] < 0 else (low, high)
            bounds[2 * i + 2] = (middle, high) if signs[f] > 0 else (low, middle) if signs[f] < 0 else (low, high)
        leaf = node - inner
        g, h = np.bincount(leaf, grad, leaves), np.bincount(leaf, hess, leaves)
        limits = np.array([bounds[inner + k] for k in range(leaves)])
        value[t] = rate * np.clip(g / (h + ridge), limits[:, 0], limits[:, 1])
        total += value[t][leaf]
    return Forest(base, feature, threshold, value)


def _best_split(binned, grad, hess, edges, signs, ridge, low, high):
    """The split with the highest gain that keeps to its feature's sign, or None."""
    best, found = 1e-6, None
    if len(binned) < 2:
        return None
    for f, e in enumerate(edges):
        if not len(e):
            continue
        g = np.cumsum(np.bincount(binned[:, f], grad, len(e) + 1))
        h = np.cumsum(np.bincount(binned[:, f], hess, len(e) + 1))
        gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
        left = np.clip(gl / (hl + ridge), low, high)
        right = np.clip(gr / (hr + ridge), low, high)
        gain = gl ** 2 / (hl + ridge) + gr ** 2 / (hr + ridge) - g[-1] ** 2 / (h[-1] + ridge)
        gain[(signs[f] * (right - left) < 0) | (hl < 1e-3) | (hr < 1e-3)] = 0
        k = int(gain.argmax())
        if gain[k] > best:
            best, found = gain[k], (f, k, left[k], right[k])
    return found
