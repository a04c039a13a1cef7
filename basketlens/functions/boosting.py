"""Binary logistic boosting of small regression trees, for rows with weights.

A helper for tasks that fit one model each. Rows with equal features are one
row here, with its number of rows and of positive ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one row of each array per tree.

    The children of node ``i`` are ``2 * i + 1`` (feature at most ``threshold``)
    and ``2 * i + 2``. A node without a split has feature -1.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray  # what a leaf adds to the log-odds
    gain: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Chance of the positive class for each row of ``features``."""
        odds, every = np.zeros(len(features)), np.arange(len(features))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(features), np.int64)
            for _ in range((len(feature) + 1).bit_length() - 2):
                split = feature[node]
                right = features[every, split] > threshold[node]
                node = np.where(split < 0, node, 2 * node + 1 + right)
            odds += value[node]
        return 1 / (1 + np.exp(-odds))


def fit_trees(features: np.ndarray, positive: np.ndarray, rows: np.ndarray, params) -> Trees:
    """Grow ``params.n_trees`` trees level by level, each on the error that those before it leave.

    ``params`` is a ``BoostingParams``: splits need a gain above 0 and of at
    least ``min_gain``, and ``leaf_penalty`` shrinks the values of small leaves.
    """
    width, penalty = features.shape[1], params.leaf_penalty
    edges = []
    for column in features.T:
        values = np.unique(column)
        if len(values) > params.max_bins:
            values = np.unique(np.quantile(column, np.linspace(0, 1, params.max_bins + 1), method="higher"))
        edges.append(values)
    first = np.cumsum([0, *map(len, edges)])
    bins = np.stack([first[i] + np.searchsorted(edges[i], features[:, i]) for i in range(width)], axis=1)
    limits, of_feature = np.concatenate(edges), np.repeat(np.arange(width), np.diff(first))

    nodes = 2 ** (params.max_depth + 1) - 1
    feature = np.full((params.n_trees, nodes), -1)
    threshold, value, gain = (np.zeros((params.n_trees, nodes)) for _ in range(3))
    odds = np.zeros(len(features))
    for tree in range(params.n_trees):
        chance = 1 / (1 + np.exp(-odds))
        error, weight = positive - rows * chance, rows * chance * (1 - chance)
        node = np.zeros(len(features), np.int64)
        for depth in range(params.max_depth):
            low, many = 2**depth - 1, 2**depth
            at_level = node >= low
            cell = ((node[at_level] - low)[:, None] * len(limits) + bins[at_level]).ravel()
            sums = [np.bincount(cell, np.repeat(x[at_level], width), many * len(limits)).reshape(many, -1) for x in (error, weight)]
            whole = [s[:, : first[1]].sum(axis=1, keepdims=True) for s in sums]
            left = [np.concatenate([np.cumsum(s[:, a:b], axis=1) for a, b in zip(first, first[1:])], axis=1) for s in sums]
            right = [w - part for w, part in zip(whole, left)]
            fit = lambda side: side[0] ** 2 / (side[1] + penalty)
            gains = np.where((left[1] >= params.least_weight) & (right[1] >= params.least_weight), fit(left) + fit(right) - fit(whole), 0) / 2
            best = gains.argmax(axis=1)
            gained = gains[np.arange(many), best]
            split = (gained > 1e-9) & (gained >= params.min_gain)
            if not split.any():
                break
            here = low + np.flatnonzero(split)
            feature[tree, here], threshold[tree, here] = of_feature[best[split]], limits[best[split]]
            gain[tree, here] = gained[split]
            moves = at_level & (feature[tree, node] >= 0)
            own = node[moves]
            node[moves] = 2 * own + 1 + (features[moves, feature[tree, own]] > threshold[tree, own])
        totals = [np.bincount(node, x, nodes) for x in (error, weight)]
        value[tree] = params.learning_rate * totals[0] / (totals[1] + penalty)
        odds += value[tree, node]
    return Trees(feature, threshold, value, gain)


def ranking_area(score: np.ndarray, positive: np.ndarray, rows: np.ndarray) -> float | None:
    """ROC area of weighted rows, ties counting half; ``None`` without both classes."""
    _, place = np.unique(score, return_inverse=True)
    pos, neg = np.bincount(place, positive), np.bincount(place, rows - positive)
    pairs = pos.sum() * neg.sum()
    return float((pos * (np.cumsum(neg) - neg / 2)).sum() / pairs) if pairs else None
