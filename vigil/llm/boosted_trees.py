"""Gradient-boosted trees for two classes, with monotonic constraints, as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 80
DEPTH = 4
RATE = 0.2
BINS = 64
MIN_ROWS = 5
RIDGE = 1.0


@dataclass
class BoostedTrees:
    """All nodes of all trees in one set of arrays. A leaf is its own child."""
    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of every row: all rows walk down all trees together."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(DEPTH):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.score(x), -30, 30)))


def best_split(binned: np.ndarray, grad: np.ndarray, hess: np.ndarray, signs: np.ndarray, low: float, high: float):
    """The allowed split of the largest gain, as (gain, feature, bin, left value, right value)."""
    best = (1e-6, -1, -1, 0.0, 0.0)
    parent = grad.sum() ** 2 / (hess.sum() + RIDGE)
    for f in range(binned.shape[1]):
        sums = [np.bincount(binned[:, f], w, BINS).cumsum() for w in (grad, hess, np.ones(len(grad)))]
        g, h, n = (s[:-1] for s in sums)
        gr, hr, nr = (s[-1] - s[:-1] for s in sums)
        left, right = (np.clip(a / (b + RIDGE), low, high) for a, b in ((g, h), (gr, hr)))
        gain = 2 * g * left - (h + RIDGE) * left ** 2 + 2 * gr * right - (hr + RIDGE) * right ** 2 - parent
        gain[(n < MIN_ROWS) | (nr < MIN_ROWS) | (signs[f] * (right - left) < 0)] = 0
        i = int(gain.argmax())
        if gain[i] > best[0]:
            best = (float(gain[i]), f, i, float(left[i]), float(right[i]))
    return best


def fit_trees(x: np.ndarray, y: np.ndarray, signs: np.ndarray) -> BoostedTrees:
    """Fit the probability of y = 1.

    ``signs`` holds 1 or -1 where the score may only rise or fall with a feature, else 0. A
    constrained split also bounds the leaves below it by the middle of its two sides, which
    makes the whole tree monotonic. With no rows, or rows of one class, all scores are high
    or low alike.
    """
    share = (y.sum() + 1) / (len(y) + 1.5)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) if len(x) else np.zeros(1)
             for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    score = np.full(len(y), np.log(share / (1 - share)))
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots = []

    def grow(rows: np.ndarray, value: float, low: float, high: float, depth: int) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, value * RATE])
        split = best_split(binned[rows], grad[rows], hess[rows], signs, low, high) if depth < DEPTH else (0, -1, 0, 0, 0)
        if split[1] < 0:
            score[rows] += value * RATE
            return at
        _, f, i, left, right = split
        goes_left = binned[rows, f] <= i
        middle = (left + right) / 2
        lows, highs = (low, low), (high, high)
        if signs[f]:
            lows, highs = ((low, middle), (middle, high)) if signs[f] > 0 else ((middle, low), (high, middle))
        nodes[at][:2] = f, edges[f][min(i, len(edges[f]) - 1)]
        nodes[at][2] = grow(rows[goes_left], left, lows[0], highs[0], depth + 1)
        nodes[at][3] = grow(rows[~goes_left], right, lows[1], highs[1], depth + 1)
        return at

    for _ in range(TREES if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0.0, -np.inf, np.inf, 0))
    table = np.array(nodes, float).reshape(len(nodes), 5)
    whole = [table[:, k].astype(np.int64) for k in (0, 2, 3)]
    return BoostedTrees(base, np.array(roots, np.int64), whole[0], table[:, 1], whole[1], whole[2], table[:, 4])
