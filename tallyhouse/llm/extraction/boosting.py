"""Gradient-boosted decision trees with logistic loss, small enough to serialize with the tasks.

The trees are oblivious: all nodes at a level share the same split. Each tree is evaluated with a
few vectorized comparisons, inside the task that parsed the page. Spark ML's tree models would need
one row per DOM node, and those rows would have to be regrouped by page for decoding.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 24
_LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious trees, each with a split feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict log-odds for a matrix of shape (n_features, n_samples)."""
        logits = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            logits += leaf_values[
                _get_leaf_indices(feature_matrix, features, thresholds)
            ]
        return logits


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 160,
    depth: int = 6,
    learning_rate: float = 0.3,
    examples_per_tree: int = 4000,
) -> BoostedTrees:
    """Fit the ensemble with Newton boosting. Training is deterministic.

    Each tree's splits are chosen on a sample weighted towards examples with large gradients. Its
    leaf values are computed from all examples.
    """
    quantiles = np.linspace(0, 1, _NUM_BINS, endpoint=False)[:-1]
    bin_edges = np.quantile(feature_matrix, quantiles, axis=1, method="lower").T
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix)], np.uint8
    )
    rng = np.random.default_rng(0)
    logits, trees = np.zeros(len(labels)), []
    for _ in range(num_trees):
        predicted = 1 / (1 + np.exp(-logits))
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        importance = np.abs(gradients) + 1e-4
        sample_probs = np.minimum(1, examples_per_tree * importance / importance.sum())
        sample = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        weighted = [
            values[sample] / sample_probs[sample] for values in (gradients, hessians)
        ]
        features, split_bins = _choose_splits(bins[:, sample], *weighted, depth)
        leaf_indices = _get_leaf_indices(bins, features, split_bins)
        grad_sum, hess_sum = (
            np.bincount(leaf_indices, v, 2**depth) for v in (gradients, hessians)
        )
        leaf_values = learning_rate * (grad_sum / (hess_sum + _LEAF_PENALTY)).clip(
            -3, 3
        )
        logits += leaf_values[leaf_indices]
        trees.append((features, bin_edges[features, split_bins], leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _choose_splits(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list[int], list[int]]:
    """Greedily choose each level's split feature and bin to maximize the gain over all leaves."""
    num_features = len(bins)
    flat_bins = bins + _NUM_BINS * np.arange(num_features)[:, None]
    tiled_stats = [np.tile(values, num_features) for values in (gradients, hessians)]
    features, split_bins = [], []
    for level in range(depth):
        shape = (2**level, num_features, _NUM_BINS)
        hist_indices = (
            flat_bins
            + num_features
            * _NUM_BINS
            * _get_leaf_indices(bins, features, split_bins).astype(int)
        ).ravel()
        cum_grad, cum_hess = (
            np.bincount(hist_indices, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in tiled_stats
        )
        sides = [
            (cum_grad, cum_hess),
            (cum_grad[..., -1:] - cum_grad, cum_hess[..., -1:] - cum_hess),
        ]
        gains = sum(g**2 / (h + _LEAF_PENALTY) for g, h in sides).sum(axis=0)
        feature, split_bin = divmod(int(gains.argmax()), _NUM_BINS)
        features.append(feature)
        split_bins.append(split_bin)
    return features, split_bins


def _get_leaf_indices(
    feature_matrix: np.ndarray, features: list[int], thresholds: list[float]
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_indices = 2 * leaf_indices + (feature_matrix[feature] > threshold)
    return leaf_indices
