"""Gradient-boosted binary classification trees with monotonic constraints, as flat NumPy arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BINS = 256
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


class BoostedTrees(NamedTuple):
    """A tree ensemble stored as one array per node field.

    A row goes to ``children[node, 1]`` if its ``feature`` exceeds the ``threshold``, and
    otherwise to ``children[node, 0]``. Leaves point to themselves, so all rows can traverse all
    trees in ``depth`` vectorised steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, go_right.astype(np.intp)]
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(margin / 2))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, with quantile histogram splits.

    ``constraints`` sets the probability's monotonicity in each feature: 1 for non-decreasing,
    -1 for non-increasing, 0 for unconstrained. With no training rows, the model predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(rows, np.array(constraints), learning_rate)
    margins = np.full(len(labels), bias)
    roots = [
        builder.add_tree(labels, margins, depth)
        for _ in range(n_trees if len(rows) else 0)
    ]
    feature, threshold, left, right, value = np.array(builder.nodes).reshape(-1, 5).T
    children = np.column_stack([left, right]).astype(np.intp)
    return BoostedTrees(
        np.array(roots, np.intp),
        feature.astype(np.intp),
        threshold,
        children,
        value,
        depth,
        bias,
    )


class _TreeBuilder:
    """Appends trees to a list of (feature, threshold, left, right, value) nodes."""

    def __init__(
        self, rows: np.ndarray, constraints: np.ndarray, learning_rate: float
    ) -> None:
        self.nodes: list[tuple] = []
        self._rows = rows
        self._directions = constraints
        self._learning_rate = learning_rate
        ranks = np.column_stack(
            [np.searchsorted(np.sort(column), column) for column in rows.T]
        )
        self._bins = ranks * _BINS // max(len(rows), 1)

    def add_tree(self, labels: np.ndarray, margins: np.ndarray, depth: int) -> int:
        """Fit one tree, add its predictions to ``margins`` in place, and return its root index."""
        probs = sigmoid(margins)
        stats = np.stack([probs - labels, probs * (1 - probs), np.ones(len(labels))])

        def build_subtree(
            row_ids: np.ndarray, max_depth: int, low: float, high: float
        ) -> int:
            node = len(self.nodes)
            value = (
                self._learning_rate
                * _newton_step(stats[:, row_ids].sum(1), low, high)[0]
            )
            self.nodes.append((0, np.inf, node, node, value))
            split = (
                self._best_split(row_ids, stats[:, row_ids], low, high)
                if max_depth
                else None
            )
            if split is None:
                margins[row_ids] += value
                return node
            feature, go_right, midpoint = split
            # Bound each subtree's leaf values at the midpoint to preserve monotonicity at any depth.
            lower = (low, midpoint)
            upper = (midpoint, high)
            inherited = (low, high)
            child_bounds = {
                1: (lower, upper),
                -1: (upper, lower),
                0: (inherited, inherited),
            }
            left_bounds, right_bounds = child_bounds[self._directions[feature]]
            values = self._rows[row_ids, feature]
            threshold = (values[~go_right].max() + values[go_right].min()) / 2
            left = build_subtree(row_ids[~go_right], max_depth - 1, *left_bounds)
            right = build_subtree(row_ids[go_right], max_depth - 1, *right_bounds)
            self.nodes[node] = (feature, threshold, left, right, value)
            return node

        return build_subtree(np.arange(len(labels)), depth, -np.inf, np.inf)

    def _best_split(
        self, row_ids: np.ndarray, stats: np.ndarray, low: float, high: float
    ) -> tuple[int, np.ndarray, float] | None:
        """Return the best split's feature, right-child mask and mean child step, or ``None``."""
        n_features = len(self._directions)
        bins = (self._bins[row_ids] + _BINS * np.arange(n_features)).ravel()
        hists = [
            np.bincount(bins, np.repeat(s, n_features), n_features * _BINS)
            for s in stats
        ]
        left = np.reshape(hists, (3, n_features, _BINS)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        left_step, left_gain = _newton_step(left, low, high)
        right_step, right_gain = _newton_step(right, low, high)
        is_valid = (np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS) & (
            self._directions[:, None] * (right_step - left_step) >= 0
        )
        gain = is_valid * (
            left_gain + right_gain - _newton_step(stats.sum(1), low, high)[1]
        )
        feature, split_bin = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[feature, split_bin] <= 1e-9:
            return None
        midpoint = (left_step[feature, split_bin] + right_step[feature, split_bin]) / 2
        return int(feature), self._bins[row_ids, feature] > split_bin, midpoint


def _newton_step(
    stats: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value in ``[low, high]`` and its estimated loss reduction."""
    gradient = stats[0]
    hessian = stats[1] + _L2_PENALTY
    step = np.clip(-gradient / hessian, low, high)
    return step, -(gradient * step + hessian * step**2 / 2)
