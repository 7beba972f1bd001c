"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``l2`` regularises leaf values; ``min_gain`` is the loss reduction needed to split."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per row, in heap order: the children of node ``n`` are ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold. Nodes without a split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's positive-class probability, traversing all trees together one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimising logistic loss with Newton steps. With no samples, the model always predicts 0.5."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (params.trees if len(samples) else 0, 2**params.depth - 1)
    forest = Forest(
        prior,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((shape[0], shape[1] + 1)),
    )
    if not len(samples):
        return forest

    edges = np.stack([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(
        [
            np.searchsorted(upper_edges, column)
            for upper_edges, column in zip(edges, samples.T)
        ]
    )
    margins = np.full(len(samples), prior)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        predicted = _sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        node_indices = np.zeros(len(samples), np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            features, split_bins = _find_best_splits(
                binned, node_indices, n_nodes, residuals, hessians, params
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                features, split_bins
            ]
            node_indices = 2 * node_indices + (
                binned[features[node_indices], sample_indices]
                > split_bins[node_indices]
            )
        residual_sum, hessian_sum = (
            np.bincount(node_indices, values, 2**params.depth)
            for values in (residuals, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * residual_sum / (hessian_sum + params.l2)
        )
        margins += forest.leaves[tree, node_indices]
    return forest


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between adjacent distinct values. The last edge is infinite."""
    distinct = np.append(np.unique(values).astype(np.float64), np.inf)
    indices = np.searchsorted(
        distinct, np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    )
    return (distinct[indices] + distinct[indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in one tree level."""
    node_offsets = node_indices * params.bins

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(node_offsets + bins, values, n_nodes * params.bins)
            for bins in binned
        ]
        return (
            np.reshape(histograms, (len(binned), n_nodes, params.bins))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + params.l2) / 2

    left_res = cumulative_histograms(residuals)
    left_hess = cumulative_histograms(hessians)
    total_res = left_res[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = (
        score(left_res, left_hess)
        + score(total_res - left_res, total_hess - left_hess)
        - score(total_res, total_hess)
    )
    features, split_bins = np.divmod(
        gains.reshape(n_nodes, -1).argmax(axis=1), params.bins
    )
    return features, np.where(
        gains.max(axis=(1, 2)) > params.min_gain, split_bins, params.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
