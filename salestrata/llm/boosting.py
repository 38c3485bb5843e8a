"""Gradient-boosted trees for a few dense features, small enough to serialise with every task.

Split finding is histogram-based and uses the second-order gain of Chen and Guestrin, "XGBoost: A
Scalable Tree Boosting System", 2016.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from salestrata.llm.fitting import sigmoid

_BINS = 32
_L2_PENALTY = 1.0
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree rooted at node 1. Node ``n`` has children ``2n`` and ``2n + 1``."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def __call__(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        node = np.ones(len(features), np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            node = 2 * node + (
                features[rows, self.columns[node]] > self.thresholds[node]
            )
        return self.leaves[node - len(self.leaves)]


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, midway between distinct values. The last is infinite."""
    unique_values = np.unique(values).astype(np.float64)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    indices = np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(
        int
    )
    return np.concatenate([midpoints[indices], np.full(_BINS - len(indices), np.inf)])


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    rows = np.arange(len(bins))
    n_features = bins.shape[1]
    columns = np.zeros(2**depth, np.int64)
    thresholds = np.full(2**depth, np.inf)
    node_ids = np.zeros(len(bins), np.int64)
    for n_nodes in 2 ** np.arange(depth):
        flat_indices = (
            (node_ids[:, None] * n_features + np.arange(n_features)) * _BINS + bins
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(
                flat_indices,
                np.repeat(values, n_features),
                n_nodes * n_features * _BINS,
            )
            .reshape(n_nodes, n_features, _BINS)
            .cumsum(axis=2)
            for values in (gradients, hessians)
        )
        left_score = grad_sum**2 / (hess_sum + _L2_PENALTY)
        right_score = (grad_sum[..., -1:] - grad_sum) ** 2 / (
            hess_sum[..., -1:] - hess_sum + _L2_PENALTY
        )
        gains = (left_score + right_score - left_score[..., -1:]).reshape(n_nodes, -1)
        best_split = np.where(
            gains.max(axis=1) > _MIN_GAIN, gains.argmax(axis=1), _BINS - 1
        )
        column, split_bin = np.divmod(best_split, _BINS)
        columns[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
            column,
            bin_edges[column, split_bin],
        )
        node_ids = 2 * node_ids + (bins[rows, column[node_ids]] > split_bin[node_ids])
    grad_sum, hess_sum = (
        np.bincount(node_ids, values, 2**depth) for values in (gradients, hessians)
    )
    return Tree(columns, thresholds, -grad_sum / (hess_sum + _L2_PENALTY))


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    rate: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> BoostedTrees:
        """Fit the ensemble by minimising logistic loss on 0/1 labels."""
        bin_edges = np.array([_compute_bin_edges(column) for column in features.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(n_trees):
            probs = sigmoid(margins)
            trees.append(
                _grow_tree(bins, bin_edges, probs - labels, probs * (1 - probs), depth)
            )
            margins += learning_rate * trees[-1](features)
        return cls(prior, learning_rate, tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.prior + self.rate * sum(tree(features) for tree in self.trees)
