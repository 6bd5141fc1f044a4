"""Isolation forest (Liu, Ting and Zhou 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``.

    Each node splits on ``feature`` at the threshold ``cut``; ``low`` and ``high`` are that feature's
    range in the node's sample. ``cost`` is the node's contribution to the path length: 1 for a
    split, the expected remaining length for a leaf, and 0 below a leaf.
    """

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cost: np.ndarray
    usual_length: float

    @classmethod
    def fit(cls, points: np.ndarray, trees: int, rows_per_tree: int, seed: int) -> Self:
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(points))
        first_leaf = 2 ** math.ceil(math.log2(max(sample_size, 2)))
        feature = np.zeros((trees, 2 * first_leaf), np.intp)
        threshold, low, high = (
            np.full(feature.shape, sign * np.inf) for sign in (1, -1, 1)
        )
        cost = np.zeros(feature.shape)
        for tree in range(trees):
            stack = [(1, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, sample = stack.pop()
                varying_features = np.flatnonzero((sample != sample[:1]).any(axis=0))
                if node >= first_leaf or not len(varying_features):
                    cost[tree, node] = average_path_length(len(sample))
                    continue
                index = tree, node
                feature[index] = varying_features[rng.integers(len(varying_features))]
                values = sample[:, feature[index]]
                low[index], high[index], cost[index] = values.min(), values.max(), 1.0
                threshold[index] = rng.uniform(low[index], high[index])
                right_mask = values > threshold[index]
                stack += [
                    (2 * node, sample[~right_mask]),
                    (2 * node + 1, sample[right_mask]),
                ]
        return cls(
            feature,
            threshold,
            low,
            high,
            cost,
            max(average_path_length(sample_size), 1.0),
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]: about 0.5 for an average path length, higher if shorter.

        A point outside a node's sample range would have widened the range its threshold was drawn
        from. Its path ends at that node with the probability that the threshold would have fallen
        between the point and the sample.
        """
        total_length = np.zeros(len(points))
        row_indices = np.arange(len(points))
        depth = self.cost.shape[1].bit_length() - 1
        trees = zip(self.feature, self.cut, self.low, self.high, self.cost)
        for feature, threshold, low, high, cost in trees:
            node = np.ones(len(points), np.intp)
            reach_prob = np.ones(len(points))
            for _ in range(depth):
                total_length += reach_prob * cost[node]
                values = points[row_indices, feature[node]]
                node_min = low[node]
                node_max = high[node]
                gap = np.abs(values - np.clip(values, node_min, node_max))
                reach_prob *= 1 - gap / (gap + node_max - node_min)
                node = 2 * node + (values > threshold[node])
        return 2 ** (-total_length / (len(self.cost) * self.usual_length))


def average_path_length(num_rows: int) -> float:
    """Return the expected leaf depth of a random binary tree built on ``num_rows`` rows."""
    return 2 * sum(1 / count for count in range(2, num_rows + 1))
