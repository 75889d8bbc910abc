"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays.

MLlib trees do not support constraints, so this module trains on histograms of a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Settings:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Tree ensemble stored as parallel node arrays. A leaf is its own left and right child."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        directions: Sequence[int],
        settings: Settings = Settings(),
    ) -> Forest:
        """Fit to 0/1 labels by minimising logistic loss. With no rows, the model predicts 0.5.

        ``directions`` sets each feature's monotonic constraint: +1 for non-decreasing, -1 for
        non-increasing, 0 for none. Ties between splits go to the first feature and lowest threshold.
        """
        builder = _TreeBuilder(features, directions, settings)
        bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        roots = []
        for _ in range(settings.trees):
            predicted = _sigmoid(bias + builder.margins)
            roots.append(
                builder.grow_tree(labels - predicted, predicted * (1 - predicted))
            )
        return cls(
            bias, settings.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict probabilities with a level-by-level traversal, vectorized over rows and trees."""
        rows = np.arange(len(features))[:, None]
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = features[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(left_mask, self.left[node], self.right[node])
        return _sigmoid(self.bias + self.value[node].sum(axis=1))


@dataclass(frozen=True)
class _Split:
    gain: float
    feature: int
    last_left_bin: int
    middle: float


class _TreeBuilder:
    """Grows trees, appending them to ``nodes`` and adding leaf values to the rows' ``margins``."""

    def __init__(
        self, features: np.ndarray, directions: Sequence[int], settings: Settings
    ):
        self.features = features
        self.directions = directions
        self.settings = settings
        self.bins = [_bin(values, settings.bins) for values in features.T]
        self.margins = np.zeros(len(features))
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def grow_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> int:
        stats = np.array([residuals, hessians, np.ones(len(residuals))])
        return self._grow(np.arange(len(residuals)), stats, 0, (-math.inf, math.inf))

    def _grow(
        self,
        rows: np.ndarray,
        stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> int:
        node = len(self.nodes)
        value = self.settings.learning_rate * float(
            self._step(stats.sum(axis=1), bounds)[0]
        )
        self.nodes.append((0, 0.0, node, node, value))
        split = (
            self._best_split(rows, stats, bounds)
            if depth < self.settings.depth
            else None
        )
        if split is None:
            self.margins[rows] += value
            return node

        # To enforce monotonicity, bound each subtree's leaves by the midpoint of the child values.
        direction = self.directions[split.feature]
        child_bounds = [(bounds[0], split.middle), (split.middle, bounds[1])]
        left_mask = self.bins[split.feature][rows] <= split.last_left_bin
        sides = zip(
            (left_mask, ~left_mask),
            child_bounds[::direction] if direction else [bounds] * 2,
        )
        left, right = (
            self._grow(rows[mask], stats[:, mask], depth + 1, limits)
            for mask, limits in sides
        )
        values = self.features[rows, split.feature]
        threshold = (values[left_mask].max() + values[~left_mask].min()) / 2
        self.nodes[node] = (split.feature, threshold, left, right, 0.0)
        return node

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ) -> _Split | None:
        total = stats.sum(axis=1, keepdims=True)
        parent_gain = self._step(total, bounds)[1]
        splits = []
        for feature, direction in enumerate(self.directions):
            bins = self.bins[feature][rows]
            left = np.cumsum(
                [np.bincount(bins, s, self.settings.bins) for s in stats], axis=1
            )
            right = total - left
            left_value, left_gain = self._step(left, bounds)
            right_value, right_gain = self._step(right, bounds)
            is_valid = np.minimum(left[2], right[2]) >= self.settings.min_leaf_rows
            is_valid &= direction * (right_value - left_value) >= 0
            gains = np.where(is_valid, left_gain + right_gain - parent_gain, -math.inf)
            idx = int(gains.argmax())
            splits.append(
                _Split(
                    gains[idx], feature, idx, (left_value[idx] + right_value[idx]) / 2
                )
            )
        best = max(splits, key=lambda split: split.gain)
        return best if best.gain > self.settings.min_gain else None

    def _step(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Newton step clipped to ``bounds`` and its gain (twice the loss reduction)."""
        residual = sums[0]
        hessian = sums[1] + self.settings.l2
        step = np.clip(residual / hessian, *bounds)
        return step, step * (2 * residual - hessian * step)


def _bin(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Assign values to quantile bins, keeping equal values in the same bin."""
    return np.searchsorted(np.sort(values), values) * num_bins // max(len(values), 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
