"""Gradient-boosted trees for a yes-or-no outcome, over features cut into bins.

A tree is a full binary one of a fixed depth, so all rows take the same number of steps. A
branch that ends early repeats its value below.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 64
MIN_ROWS = 20
SHRINK = 1.0
# Share of the features that each tree may use.
FEATURE_SHARE = 0.5


class Trees(NamedTuple):
    """Per tree its inner nodes' features and cuts, level by level, and its leaves' shares of the log odds."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray


def bin_edges(column: np.ndarray) -> np.ndarray:
    """Values that part a column into bins of about equal size; a row lies at or below its edge."""
    return np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="inverted_cdf"))


def best_splits(binned: np.ndarray, node: np.ndarray, nodes: int, slope: np.ndarray, curve: np.ndarray):
    """For each node its best feature, bin and gain, from sums of the loss's slope and curvature by bin."""
    width = binned.shape[1]
    keys = (binned + (node * (width * BINS))[:, None]).ravel()

    def below(values):
        sums = np.bincount(keys, None if values is None else np.repeat(values, width), nodes * width * BINS)
        return sums.reshape(nodes, width, BINS).cumsum(axis=2)

    g, h, n = below(slope), below(curve), below(None)
    all_g, all_h, all_n = g[:, :1, -1:], h[:, :1, -1:], n[:, :1, -1:]
    gain = g ** 2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g ** 2 / (all_h + SHRINK)
    gain[(n < MIN_ROWS) | (all_n - n < MIN_ROWS)] = 0
    flat = gain.reshape(nodes, -1)
    at = flat.argmax(axis=1)
    return at // BINS, at % BINS, flat[np.arange(nodes), at]


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int, rate: float, depth: int,
              seed: int) -> tuple[Trees, np.ndarray]:
    """Fit trees one after another to the log loss; also returns each feature's total gain."""
    rng = np.random.default_rng(seed)
    rows, width = x.shape
    edges = [bin_edges(c) for c in x.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], axis=1) if width else x.astype(int)
    inner, used = 2 ** depth - 1, max(1, round(width * FEATURE_SHARE))
    out = Trees(np.zeros((trees, inner), np.int32), np.full((trees, inner), np.inf), np.zeros((trees, 2 ** depth)))
    gains, odds = np.zeros(width), np.zeros(rows)
    for tree in range(trees if rows and width else 0):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = weight * (y - chance), weight * chance * (1 - chance)
        columns = np.sort(rng.choice(width, used, replace=False))
        part = binned[:, columns] + np.arange(used) * BINS
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            sizes = np.bincount(node, minlength=2 ** level)
            big = np.flatnonzero(sizes >= 2 * MIN_ROWS)
            place = np.full(2 ** level, -1)
            place[big] = np.arange(len(big))
            asked = np.flatnonzero(place[node] >= 0)
            right = np.zeros(rows, bool)
            if len(asked):
                feature, cut, gain = best_splits(part[asked], place[node[asked]], len(big), slope[asked], curve[asked])
                good = gain > 1e-9
                chosen = columns[feature]
                at = 2 ** level - 1 + big[good]
                out.features[tree, at] = chosen[good]
                out.cuts[tree, at] = [edges[f][c] for f, c in zip(chosen[good], cut[good], strict=True)]
                np.add.at(gains, chosen[good], gain[good])
                home = place[node[asked]]
                right[asked] = good[home] & (binned[asked, chosen[home]] > cut[home])
            node = 2 * node + right
        total, curved = (np.bincount(node, v, 2 ** depth) for v in (slope, curve))
        out.leaves[tree] = rate * total / (curved + SHRINK)
        odds += out.leaves[tree, node]
    return out, gains


def probabilities(model: Trees, x: np.ndarray, after: list[int] | None = None) -> np.ndarray:
    """The chance of a yes for each row, by the first ``after`` trees, one column for each such number."""
    after = [len(model.leaves)] if after is None else after
    rows, depth = np.arange(len(x)), int(model.leaves.shape[1]).bit_length() - 1
    odds, out = np.zeros(len(x)), np.zeros((len(x), len(after)))
    for tree in range(max(after) + 1):
        for k in np.flatnonzero(np.equal(after, tree)):
            out[:, k] = 1 / (1 + np.exp(-odds))
        if tree == max(after):
            break
        at = np.zeros(len(x), np.int64)
        for _ in range(depth):
            at = 2 * at + 1 + (x[rows, model.features[tree, at]] > model.cuts[tree, at])
        odds = odds + model.leaves[tree, at - (2 ** depth - 1)]
    return out
