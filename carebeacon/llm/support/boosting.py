"""Numerical routines for histogram-based gradient boosting with logistic loss."""

import numpy as np


def compute_quantile_edges(features: np.ndarray, num_bins: int) -> list[np.ndarray]:
    """Return fewer than `num_bins` bin edges per row of `features`, midway between observed values."""
    edges = []
    for values in features:
        distinct = np.unique(values)
        lower_indices = np.arange(max(len(distinct) - 1, 0))
        if len(distinct) > num_bins:
            quantiles = np.quantile(
                values, np.arange(1, num_bins) / num_bins, method="lower"
            )
            lower_indices = np.intersect1d(
                lower_indices, np.searchsorted(distinct, quantiles)
            )
        edges.append((distinct[lower_indices] + distinct[lower_indices + 1]) / 2)
    return edges


def to_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Map each value to its bin index, the number of its feature's edges below it."""
    bins = np.empty(features.shape, np.min_scalar_type(max(map(len, edges))))
    for row, feature_edges, values in zip(bins, edges, features):
        row[:] = np.searchsorted(feature_edges, values)
    return bins


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_residuals_and_weights(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative gradient and the Hessian of the loss, stacked as two rows."""
    probabilities = sigmoid(logits)
    return np.stack([labels - probabilities, probabilities * (1 - probabilities)])


def build_histogram(
    bin_indices: np.ndarray, gradient_stats: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sum the residuals and weights in each of `num_bins` histogram bins."""
    return np.stack(
        [np.bincount(bin_indices, values, num_bins) for values in gradient_stats]
    )


def leaf_value(sums: np.ndarray, l2_reg: float) -> np.ndarray:
    """Return each leaf's Newton step from its residual and weight sums."""
    return sums[0] / (sums[1] + l2_reg)


def leaf_gain(sums: np.ndarray, l2_reg: float) -> np.ndarray:
    """Return twice the expected loss reduction from applying `leaf_value`."""
    return sums[0] ** 2 / (sums[1] + l2_reg)


def compute_split_gains(sums: np.ndarray, l2_reg: float) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin on the last axis."""
    left_sums = sums.cumsum(axis=-1)
    return leaf_gain(left_sums, l2_reg) + leaf_gain(
        left_sums[..., -1:] - left_sums, l2_reg
    )
