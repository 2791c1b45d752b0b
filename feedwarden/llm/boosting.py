"""Gradient-boosted trees with monotonic constraints, stored as flat NumPy arrays.

Trees minimize logistic loss using Newton steps (Chen and Guestrin, "XGBoost", 2016). For a split on
a constrained feature, the two child values must follow the constraint's direction, and their
midpoint bounds all leaf values in both subtrees. Each tree is therefore monotonic in that feature,
and so is the ensemble.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for ensemble size and regularization."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    min_leaf_rows: int = 3
    ridge: float = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. Both ``children`` of a leaf point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, using a vectorized level-by-level traversal."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.children[
                nodes, (feature_values > self.threshold[nodes]).astype(np.intp)
            ]
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a boosted tree ensemble to binary (0/1) labels.

    ``monotone_constraints`` has one entry per feature: 1 (increasing), -1 (decreasing) or 0
    (unconstrained). Unless both classes occur, no trees are built and every probability is 0.5.
    """
    has_both_classes = 0 < labels.sum() < len(labels)
    bias = (
        float(np.log(labels.mean() / (1 - labels.mean()))) if has_both_classes else 0.0
    )
    builder = _TreeBuilder(
        features, labels, np.asarray(monotone_constraints), config, bias
    )
    roots = [builder.add_tree() for _ in range(config.trees if has_both_classes else 0)]
    node_table = np.array(builder.nodes, np.float64).reshape(-1, 5)
    return Forest(
        roots=np.array(roots, np.intp),
        feature=node_table[:, 0].astype(np.intp),
        threshold=node_table[:, 1].copy(),
        children=node_table[:, 2:4].astype(np.intp),
        value=node_table[:, 4].copy(),
        depth=config.depth,
        bias=bias,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class _TreeBuilder:
    """Appends trees to ``nodes``, storing each node as (feature, threshold, left, right, value)."""

    def __init__(
        self,
        features,
        labels,
        monotone_constraints,
        config: BoostingConfig,
        bias: float,
    ):
        self.columns = np.ascontiguousarray(features.T)
        self.sorted_rows = np.argsort(self.columns, axis=1, kind="stable")
        self.labels = labels
        self.directions = monotone_constraints
        self.settings = config
        self.margins = np.full(len(labels), bias)
        self.nodes: list[tuple] = []

    def add_tree(self) -> int:
        probs = _sigmoid(self.margins)
        self.gradient, self.curvature = probs - self.labels, probs * (1 - probs)
        return self._grow(self.sorted_rows, self.settings.depth, -np.inf, np.inf)

    def _grow(self, rows: np.ndarray, depth: int, lower: float, upper: float) -> int:
        """Add a subtree; ``rows`` holds its row indices per feature, sorted by that feature."""
        node_id = len(self.nodes)
        sums = self.gradient[rows[0]].sum(), self.curvature[rows[0]].sum()
        step, loss = self._newton_step(*sums, lower, upper)
        leaf_value = step * self.settings.learning_rate
        self.nodes.append((0, 0.0, node_id, node_id, leaf_value))
        split = self._best_split(rows, loss, lower, upper) if depth else None
        if split is None:
            self.margins[rows[0]] += leaf_value
            return node_id
        feature, threshold, midpoint = split
        below = (lower, midpoint)
        above = (midpoint, upper)
        unconstrained = (lower, upper)
        bounds = {
            1: (below, above),
            -1: (above, below),
            0: (unconstrained, unconstrained),
        }[self.directions[feature]]
        left_mask = (self.columns[feature] <= threshold)[rows]
        left = self._grow(rows[left_mask].reshape(len(rows), -1), depth - 1, *bounds[0])
        right = self._grow(
            rows[~left_mask].reshape(len(rows), -1), depth - 1, *bounds[1]
        )
        self.nodes[node_id] = (feature, threshold, left, right, 0.0)
        return node_id

    def _best_split(
        self, rows: np.ndarray, parent_loss: float, lower: float, upper: float
    ):
        """Return the best valid split as (feature, threshold, midpoint of the child values).

        Returns None if no valid split reduces the loss.
        """
        num_rows = rows.shape[1]
        min_rows = self.settings.min_leaf_rows
        if num_rows < 2 * min_rows:
            return None
        values = np.take_along_axis(self.columns, rows, axis=1)
        cum_gradient = self.gradient[rows].cumsum(1)
        cum_hessian = self.curvature[rows].cumsum(1)
        last_left = np.s_[:, min_rows - 1 : -min_rows]
        first_right = np.s_[:, min_rows : num_rows - min_rows + 1]
        left_sums = cum_gradient[last_left], cum_hessian[last_left]
        right_sums = (
            cum_gradient[:, -1:] - left_sums[0],
            cum_hessian[:, -1:] - left_sums[1],
        )
        left_value, left_loss = self._newton_step(*left_sums, lower, upper)
        right_value, right_loss = self._newton_step(*right_sums, lower, upper)
        is_valid = values[last_left] < values[first_right]
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, parent_loss - left_loss - right_loss, 0)
        best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_idx] <= 1e-6:
            return None
        threshold = (values[last_left][best_idx] + values[first_right][best_idx]) / 2
        return (
            best_idx[0],
            threshold,
            (left_value[best_idx] + right_value[best_idx]) / 2,
        )

    def _newton_step(self, gradient, hessian, lower: float, upper: float):
        """Return the optimal leaf value within the bounds and the resulting change in loss."""
        hessian = hessian + self.settings.ridge
        step = np.clip(-gradient / hessian, lower, upper)
        return step, step * (gradient + hessian * step / 2)
