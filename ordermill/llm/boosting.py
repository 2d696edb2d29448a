"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat arrays.

Spark ML's boosted trees lack these constraints and cannot be scored inside a Python task, where
text and page features are available. Training uses a bounded sample; scoring is distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 32


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each tree samples ``feature_share`` of the features, so no single one dominates."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.3
    l2: float = 1.0
    min_leaf_weight: float = 0.5
    feature_share: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row. Node i sends values above its threshold to 2i + 2, others to 2i + 1."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. Traversal is vectorized over rows and trees, one level per step."""
        n_trees, n_internal = self.features.shape
        values = np.ascontiguousarray(rows, np.float32)
        row_offsets = np.arange(len(rows))[:, None] * rows.shape[1]
        tree_offsets = np.arange(n_trees) * n_internal
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            index = nodes + tree_offsets
            nodes = (
                2 * nodes
                + 1
                + (
                    values.take(row_offsets + self.features.take(index))
                    > self.thresholds.take(index)
                )
            )
        return self.prior + self.leaves[np.arange(n_trees), nodes - n_internal].sum(
            axis=1
        )


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return ``BINS`` ascending thresholds between quantiles, padded with infinity. The last is always infinite."""
    quantiles = (
        np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        if len(column)
        else column
    )
    midpoints = (quantiles[:-1] + quantiles[1:]) / 2
    return np.concatenate(
        [midpoints, np.full(BINS - len(midpoints), np.inf, np.float32)]
    )


def _grow_tree(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    settings: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level. Return its split features, split bins, leaf values and each row's leaf index.

    Every node has bounds on the leaf values in its subtree. A split on a constrained feature divides
    that range between its children, which makes the whole tree monotonic and not just that split.
    """
    n_rows, n_features = bins.shape
    flat_bins = bins + np.arange(n_features) * BINS
    repeated_stats = np.repeat(gradients, n_features), np.repeat(hessians, n_features)
    nodes, low, high = (
        np.zeros(n_rows, np.intp),
        np.array([-np.inf]),
        np.array([np.inf]),
    )
    features, splits = [], []

    def compute_value_and_gain(
        gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(
            -gradient / (hessian + settings.l2), low[:, None, None], high[:, None, None]
        )
        return value, -value * (gradient + (hessian + settings.l2) * value / 2)

    for level in range(settings.depth):
        node_ids = np.arange(2**level)
        index = (flat_bins + nodes[:, None] * (n_features * BINS)).ravel()
        left_grad, left_hess = (
            np.bincount(index, values, len(node_ids) * n_features * BINS)
            .reshape(-1, n_features, BINS)
            .cumsum(axis=2)
            for values in repeated_stats
        )
        right_hess = left_hess[..., -1:] - left_hess
        left, left_gain = compute_value_and_gain(left_grad, left_hess)
        right, right_gain = compute_value_and_gain(
            left_grad[..., -1:] - left_grad, right_hess
        )
        allowed = (np.minimum(left_hess, right_hess) >= settings.min_leaf_weight) & (
            constraints[:, None] * (right - left) >= 0
        )
        gains = np.where(
            allowed, left_gain + right_gain - left_gain[..., -1:], 0
        ).reshape(len(node_ids), -1)
        is_split = gains.max(axis=1) > 1e-9
        feature, split = np.divmod(
            np.where(is_split, gains.argmax(axis=1), BINS - 1), BINS
        )

        direction = constraints[feature] * is_split
        mid = (left[node_ids, feature, split] + right[node_ids, feature, split]) / 2
        low = np.column_stack(
            [np.where(direction < 0, mid, low), np.where(direction > 0, mid, low)]
        ).ravel()
        high = np.column_stack(
            [np.where(direction > 0, mid, high), np.where(direction < 0, mid, high)]
        ).ravel()
        nodes = 2 * nodes + (bins[np.arange(n_rows), feature[nodes]] > split[nodes])
        features.append(feature)
        splits.append(split)

    leaf_totals = (
        np.bincount(nodes, values, len(low))[:, None, None]
        for values in (gradients, hessians)
    )
    return (
        np.concatenate(features),
        np.concatenate(splits),
        compute_value_and_gain(*leaf_totals)[0].ravel(),
        nodes,
    )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int] | None = None,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit boosted trees by minimising logistic loss on labels in [0, 1]. With no rows, every probability is 0.5.

    Predictions are non-decreasing in features with constraint 1 and non-increasing in those with constraint -1.
    """
    rows, n_features = rows.astype(np.float32), rows.shape[1]
    signs = np.zeros(n_features) if constraints is None else np.asarray(constraints)
    thresholds = np.stack([_compute_bin_thresholds(column) for column in rows.T])
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, rows.T, strict=True)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(rows), prior)
    rng = np.random.default_rng(settings.seed)
    trees = []
    for _ in range(settings.trees):
        sampled = rng.permutation(n_features)[
            : max(1, round(settings.feature_share * n_features))
        ]
        probs = sigmoid(logits)
        features, splits, values, leaves = _grow_tree(
            bins[:, sampled],
            probs - labels,
            probs * (1 - probs),
            signs[sampled],
            settings,
        )
        logits += settings.learning_rate * values[leaves]
        trees.append(
            (
                sampled[features],
                thresholds[sampled[features], splits],
                settings.learning_rate * values,
            )
        )
    return Forest(prior, *map(np.stack, zip(*trees, strict=True)))
