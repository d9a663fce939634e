"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Every tree is complete and stored in heap order: the children of node ``i`` are ``2i + 1`` and ``2i + 2``. A node
that does not split has an infinite threshold. Prediction is therefore branch-free: a fixed number of array
lookups, vectorised over all rows and trees.
"""

from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``ridge`` is the L2 leaf penalty; ``least_curvature`` is the minimum Hessian sum per leaf."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    least_curvature: float = 0.1


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble with one array row per tree: split features, split thresholds and leaf values in log-odds."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> FlatTrees:
    """Minimise the logistic loss with one Newton step per tree. A model fitted on no samples always predicts 0.5."""
    edges = np.array([_bin_edges(values, config.bins) for values in samples.T])
    binned = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T)
        ]
    )
    n_internal = 2**config.depth - 1
    features = np.zeros((config.trees, n_internal), np.intp)
    thresholds = np.zeros((config.trees, n_internal))
    leaves = np.zeros((config.trees, n_internal + 1))

    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), base)
    sample_idx = np.arange(len(labels))
    for tree in range(config.trees):
        probs = sigmoid(log_odds)
        grad, hess = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.intp)
        for level in range(config.depth):
            n_nodes = 2**level
            feature, split_bin = _best_splits(
                binned, nodes, n_nodes, grad, hess, config
            )
            features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[feature, split_bin]
            nodes = 2 * nodes + (binned[feature[nodes], sample_idx] > split_bin[nodes])
        step = np.bincount(nodes, grad, n_internal + 1) / (
            np.bincount(nodes, hess, n_internal + 1) + config.ridge
        )
        leaves[tree] = -config.learning_rate * step
        log_odds += leaves[tree, nodes]
    return FlatTrees(base, features, thresholds, leaves)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, midway between two observed values. The last and any unused edges are infinite.

    Half of the edges are quantile-based and half are equal-width, so a small cluster of outliers gets its own bins.
    """
    distinct = np.unique(values)
    edges = np.full(n_bins, np.inf)
    if len(distinct) > 1:
        fractions = np.arange(1, n_bins // 2) / (n_bins // 2)
        candidates = np.concatenate(
            [np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)]
        )
        upper_idx = np.unique(
            np.searchsorted(distinct, candidates, "right").clip(1, len(distinct) - 1)
        )
        edges[: len(upper_idx)] = (distinct[upper_idx - 1] + distinct[upper_idx]) / 2
    return edges


def _best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    grad: np.ndarray,
    hess: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and last left-child bin for each node of a level. The lowest index wins ties."""
    histogram_idx = nodes * config.bins + binned

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * config.bins)
            for indices in histogram_idx
        ]
        return np.reshape(histograms, (len(binned), n_nodes, config.bins)).cumsum(
            axis=2
        )

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + config.ridge)

    left_grad = cumulative_histograms(grad)
    left_hess = cumulative_histograms(hess)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gain = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gain -= score_leaf(total_grad, total_hess)
    gain[np.minimum(left_hess, total_hess - left_hess) < config.least_curvature] = 0

    gain = gain.transpose(1, 0, 2).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), config.bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, config.bins - 1)
