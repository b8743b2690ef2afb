"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as parallel arrays indexed by node.

    A row moves to node ``left`` if its ``feature`` is at most ``threshold``, otherwise to ``left + 1``.
    A leaf has an infinite threshold and points to itself, so every row can take exactly ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row, vectorized over rows and trees."""
        scores = np.empty(len(features))
        for start in range(0, len(features), SCORING_BATCH_SIZE):
            batch = features[start : start + SCORING_BATCH_SIZE]
            nodes = np.tile(self.roots, (len(batch), 1))
            for _ in range(self.depth):
                nodes = self.left[nodes] + (
                    np.take_along_axis(batch, self.feature[nodes], 1)
                    > self.threshold[nodes]
                )
            scores[start : start + len(batch)] = self.prior + self.value[nodes].sum(
                axis=1
            )
        return scores

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(features))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int] | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit trees by Newton boosting of the logistic loss on binned features. With no rows, the model predicts 0.5.

    ``constraints`` gives each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    labels = labels.astype(float)
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features,
        np.zeros(features.shape[1]) if constraints is None else np.array(constraints),
        settings,
    )
    log_odds = np.full(len(labels), prior)
    for _ in range(settings.trees):
        predicted = sigmoid(log_odds)
        log_odds += builder.add_tree(predicted - labels, predicted * (1 - predicted))
    return BoostedTrees(
        *map(np.array, zip(*builder.nodes)),
        np.array(builder.roots),
        settings.depth,
        prior,
    )


class _TreeBuilder:
    """Builds trees on a binned feature matrix, appending their nodes as (feature, threshold, left, value)."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingSettings
    ):
        self.settings = settings
        self.directions = constraints[:, None]
        self.edges = [
            _compute_bin_edges(column, settings.bins) for column in features.T
        ]
        self.binned = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )
        self.cells = self.binned + np.arange(features.shape[1]) * settings.bins
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self.roots: list[int] = []

    def add_tree(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Grow one tree and return its log-odds update for each row."""
        updates = np.zeros(len(gradient))
        self.roots.append(len(self.nodes))
        self.nodes.append(None)
        stack = [(self.roots[-1], np.arange(len(gradient)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = depth < self.settings.depth and self._best_split(
                rows, gradient[rows], hessian[rows], bounds
            )
            if not split:
                weight, _ = self._leaf(
                    gradient[rows].sum(), hessian[rows].sum(), bounds
                )
                updates[rows] = leaf_value = self.settings.learning_rate * weight
                self.nodes[node] = (0, np.inf, node, leaf_value)
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            left_mask = self.binned[rows, feature] <= split_bin
            self.nodes[node] = (feature, self.edges[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            # Under a monotonic constraint, the midpoint bounds all leaf weights in each child's subtree.
            below = (bounds[0], midpoint)
            above = (midpoint, bounds[1])
            child_bounds = {0: (bounds, bounds), 1: (below, above), -1: (above, below)}[
                self.directions[feature, 0]
            ]
            stack += [
                (left, rows[left_mask], depth + 1, child_bounds[0]),
                (left + 1, rows[~left_mask], depth + 1, child_bounds[1]),
            ]
        return updates

    def _best_split(
        self,
        rows: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child weights), or None if none has gain."""
        bin_indices = self.cells[rows].ravel()
        n_features = self.cells.shape[1]
        g, h, n = (
            np.bincount(bin_indices, weights, n_features * self.settings.bins)
            .reshape(n_features, -1)
            .cumsum(axis=1)
            for weights in (
                gradient.repeat(n_features),
                hessian.repeat(n_features),
                None,
            )
        )
        left_weight, left_gain = self._leaf(g, h, bounds)
        right_weight, right_gain = self._leaf(g[:, -1:] - g, h[:, -1:] - h, bounds)
        has_min_rows = np.minimum(n, len(rows) - n) >= self.settings.min_leaf_rows
        is_monotonic = self.directions * (right_weight - left_weight) >= 0
        gains = np.where(
            has_min_rows & is_monotonic, left_gain + right_gain - left_gain[:, -1:], 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*map(int, best), (left_weight[best] + right_weight[best]) / 2)
            if gains[best] > 1e-6
            else None
        )

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, ...]:
        """Return the optimal leaf weight within the bounds and its loss reduction."""
        regularized_hessian = hessian + self.settings.l2
        weight = np.clip(-gradient / regularized_hessian, *bounds)
        return weight, -weight * (gradient + regularized_hessian * weight / 2)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent distinct values: half evenly spaced by rank, half in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < bins:
        return midpoints
    uniform_indices = np.linspace(0, len(midpoints) - 1, bins // 2).astype(int)
    widest_gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: bins // 2 - 1]
    return midpoints[np.union1d(uniform_indices, widest_gap_indices)]
