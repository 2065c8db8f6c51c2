"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate.

See Liu, Ting and Zhou, "Isolation forest", ICDM 2008. Split features are sampled in proportion to
their range, so a small deviation from a common value doesn't score like a large one; see Guha
et al., "Robust random cut forest based anomaly detection on streams", ICML 2016.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points``."""
    if num_points <= 2:
        return max(num_points - 1, 0)
    return (
        2 * (log(num_points - 1) + np.euler_gamma) - 2 * (num_points - 1) / num_points
    )


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per array row, where node i has children 2i and 2i + 1.

    An unsplit node has an infinite threshold (``limit``), which routes all points to its left
    child. ``path`` holds each last-level node's path length, normalised by the average path length.
    """

    feature: np.ndarray
    limit: np.ndarray
    path: np.ndarray
    depth: int

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on a sample of ``per_tree`` points, or on all points if there are fewer."""
        rng = np.random.default_rng(seed)
        per_tree = min(per_tree, len(points))
        depth = ceil(log2(max(per_tree, 1)))
        shape = (trees, 2 ** (depth + 1))
        forest = cls(
            np.zeros(shape, np.int16), np.full(shape, np.inf), np.ones(shape), depth
        )
        for tree in range(trees if depth else 0):
            sample = points[rng.choice(len(points), per_tree, replace=False)]
            forest._grow_tree(tree, sample, rng)
        return forest

    def _grow_tree(
        self, tree: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        expected_length = average_path_length(len(points))
        stack = [(1, 0, points)]
        while stack:
            node, level, points = stack.pop()
            can_split = level < self.depth and len(points) > 1
            cum_ranges = np.cumsum(np.ptp(points, axis=0)) if can_split else [0]
            if not cum_ranges[-1]:
                length = level + average_path_length(len(points))
                self.path[tree, node << (self.depth - level)] = length / expected_length
                continue
            feature = np.searchsorted(
                cum_ranges, rng.uniform(0, cum_ranges[-1]), side="right"
            )
            self.feature[tree, node] = feature
            values = points[:, feature]
            threshold = self.limit[tree, node] = rng.uniform(values.min(), values.max())
            stack.append((2 * node, level + 1, points[values <= threshold]))
            stack.append((2 * node + 1, level + 1, points[values > threshold]))

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, higher for outliers."""
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.feature, self.limit, self.path
        ):
            node = np.ones(len(points), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (points[rows, features[node]] > thresholds[node])
            total_length += path_lengths[node]
        return 2 ** (-total_length / len(self.path))
