"""Gradient-boosted oblivious trees.

All nodes on one level of an oblivious tree share the same split, so a batch is scored with
vectorized comparisons and a leaf table lookup, without branching per example.
"""

from dataclasses import dataclass

import numpy as np

from carebeacon.llm.support import boosting

_NUM_BINS = 32
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as each tree's per-level split features and thresholds, and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each example (column) in `feature_matrix`."""
        total = np.zeros(feature_matrix.shape[1])
        for split_features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaf_values.take(
                _compute_leaf_indices(feature_matrix, split_features, thresholds)
            )
        return total


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 240,
    depth: int = 6,
    learning_rate: float = 0.2,
    examples_per_tree: int = 6_000,
) -> BoostedTrees:
    """Fit an ensemble to `feature_matrix`, which has one row per feature. Training is deterministic.

    Each tree's splits are chosen on about `examples_per_tree` examples, sampled in proportion to
    their absolute residuals. Its leaf values are fitted on all examples.
    """
    rng = np.random.default_rng(0)
    bin_edges = [
        edges.astype(feature_matrix.dtype)
        for edges in boosting.compute_quantile_edges(feature_matrix, _NUM_BINS)
    ]
    bins = boosting.to_bins(feature_matrix, bin_edges)
    padded_edges = [
        np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)
        for edges in bin_edges
    ]
    logits, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        gradient_stats = boosting.compute_residuals_and_weights(logits, labels)
        abs_residuals = np.abs(gradient_stats[0]) + 1e-4
        sample_probs = np.minimum(
            abs_residuals * examples_per_tree / abs_residuals.sum(), 1
        )
        sample_indices = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        split_features, split_bins = _find_best_splits(
            bins[:, sample_indices],
            gradient_stats[:, sample_indices] / sample_probs[sample_indices],
            depth,
        )
        thresholds = np.array(
            [
                padded_edges[feature][split_bin]
                for feature, split_bin in zip(split_features, split_bins)
            ]
        )
        leaf_indices = _compute_leaf_indices(feature_matrix, split_features, thresholds)
        raw_leaf_values = boosting.leaf_value(
            boosting.build_histogram(leaf_indices, gradient_stats, 1 << depth),
            _L2_PENALTY,
        )
        leaf_values = learning_rate * np.clip(raw_leaf_values, -4, 4)
        logits += leaf_values.take(leaf_indices)
        trees.append((split_features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_splits(
    bins: np.ndarray, gradient_stats: np.ndarray, depth: int
) -> np.ndarray:
    """Greedily select each level's feature and bin to split after, maximizing total gain over all leaves."""
    leaf_indices = np.zeros(bins.shape[1], np.int64)
    splits = []
    for level in range(depth):
        leaf_offsets, histogram_size = leaf_indices * _NUM_BINS, _NUM_BINS << level
        feature_histograms = [
            boosting.build_histogram(leaf_offsets + row, gradient_stats, histogram_size)
            for row in bins
        ]
        histograms = np.stack(feature_histograms, axis=1).reshape(
            2, len(bins), -1, _NUM_BINS
        )
        gains = boosting.compute_split_gains(histograms, _L2_PENALTY).sum(axis=1)
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        leaf_indices = 2 * leaf_indices + (bins[feature] > split_bin)
        splits.append((feature, split_bin))
    return np.array(splits).T


def _compute_leaf_indices(
    feature_matrix: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint16)
    for feature, threshold in zip(split_features, thresholds):
        leaf_indices += leaf_indices
        leaf_indices += feature_matrix[feature] > threshold
    return leaf_indices
