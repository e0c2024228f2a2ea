"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. `prior` holds the class 0 and class 1 pseudo-counts that smooth the base rate."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    penalty: float = 1.0
    feature_share: float = 0.5
    prior: tuple[float, float] = (1.0, 3.0)


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2."""

    base: float
    features: np.ndarray
    thresholds: (
        np.ndarray
    )  # values above the threshold go right; infinity if the node does not split
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1. Traversal is vectorised over samples and trees, one level per step."""
        tree_ids = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        node_ids = np.zeros((len(samples), len(tree_ids)), dtype=np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_ids, node_ids], axis=1
            )
            node_ids = 2 * node_ids + 1 + (values > self.thresholds[tree_ids, node_ids])
        return _sigmoid(
            self.base + self.leaves[tree_ids, node_ids - n_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss. With no samples, it always predicts the prior."""
    n_internal = 2**params.depth - 1
    base_margin = float(
        np.log(
            (labels.sum() + params.prior[1])
            / (len(labels) - labels.sum() + params.prior[0])
        )
    )
    shape = (params.trees, n_internal)
    forest = Forest(
        base_margin,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf),
        np.zeros((params.trees, n_internal + 1)),
    )
    if not len(samples):
        return forest

    bin_edges = np.stack(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), base_margin)
    sample_ids = np.arange(len(samples))
    rng = np.random.default_rng(0)
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        gradients = probabilities - labels
        hessians = probabilities * (1 - probabilities)
        feature_subset = rng.permutation(len(bin_edges))[
            : max(1, round(params.feature_share * len(bin_edges)))
        ]
        node_ids = np.zeros(len(samples), dtype=np.intp)
        for n_nodes in 2 ** np.arange(params.depth):
            best_features, split_bins = _find_best_splits(
                binned[feature_subset] + node_ids * params.bins,
                gradients,
                hessians,
                n_nodes,
                params,
            )
            split_features = feature_subset[best_features]
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            node_ids = 2 * node_ids + (
                binned[split_features[node_ids], sample_ids] > split_bins[node_ids]
            )
        newton_steps = np.bincount(node_ids, gradients, n_internal + 1) / (
            np.bincount(node_ids, hessians, n_internal + 1) + params.penalty
        )
        forest.leaves[tree] = -params.learning_rate * newton_steps
        margins += forest.leaves[tree, node_ids]
    return forest


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute upper bin edges as midpoints between quantiles. The last bin and any unused bins end at infinity."""
    quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, n_bins), method="nearest")
    )
    return np.append(
        (quantiles[1:] + quantiles[:-1]) / 2,
        np.full(n_bins + 1 - len(quantiles), np.inf),
    )


def _find_best_splits(
    histogram_indices: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    n_nodes: int,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as a feature index and the left child's last bin."""

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * params.bins).reshape(n_nodes, -1)
            for indices in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    left_grad = cumulative_histograms(gradients)
    left_hess = cumulative_histograms(hessians)
    gains = left_grad**2 / (left_hess + params.penalty)
    gains += (left_grad[..., -1:] - left_grad) ** 2 / (
        left_hess[..., -1:] - left_hess + params.penalty
    )
    best_features = gains.max(axis=2).argmax(axis=1)
    gains = gains[np.arange(n_nodes), best_features]
    # Empty bins produce several splits with equal gain; the middle one generalises best.
    tie_counts = (gains == gains.max(axis=1, keepdims=True)).cumsum(axis=1)
    middle_bins = (2 * tie_counts >= tie_counts[:, -1:]).argmax(axis=1)
    return best_features, np.where(
        gains.max(axis=1) > gains[:, -1] + 1e-9, middle_bins, params.bins - 1
    )
