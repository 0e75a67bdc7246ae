"""A generalised additive model with pairwise interactions.

The log-odds are an intercept plus one table entry per feature and per selected feature pair.
Tables are learned by cyclic boosting: each is updated in turn with a small step from a shallow tree
fitted on only that table's features. See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible
Models with Pairwise Interactions" (KDD 2013).
"""

import json
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from carebeacon.llm.support import boosting

_L2_PENALTY = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table over one or two binned features, with one axis per feature."""

    features: tuple[int, ...]
    table: np.ndarray

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each example's index into the flattened table."""
        return np.ravel_multi_index(tuple(bins[list(self.features)]), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """Per-feature bin edges, plus the intercept and terms that sum to the log-odds."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each example (column) in `features`."""
        bins = boosting.to_bins(features, self.edges)
        logits = np.full(features.shape[1], self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(bins))
        return boosting.sigmoid(logits)

    def to_json(self) -> str:
        """Serialize the model to JSON for storage or inspection."""
        terms = [
            {"features": term.features, "table": term.table.tolist()}
            for term in self.terms
        ]
        edges = [bin_edges.tolist() for bin_edges in self.edges]
        return json.dumps({"edges": edges, "intercept": self.intercept, "terms": terms})

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        """Deserialize a model from the output of `to_json`."""
        payload = json.loads(text)
        terms = [
            Term(tuple(term["features"]), np.array(term["table"]))
            for term in payload["terms"]
        ]
        return cls(
            [np.array(bin_edges) for bin_edges in payload["edges"]],
            payload["intercept"],
            terms,
        )


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_bins: int = 64,
    n_pairs: int = 8,
    n_cycles: int = 40,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    `features` has one row per feature. With no training examples, the model always predicts 0.5.
    """
    edges = boosting.compute_quantile_edges(features, n_bins)
    bins = boosting.to_bins(features, edges)
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    logits = np.full(len(labels), intercept)

    def create_term(*feature_indices: int) -> Term:
        return Term(
            feature_indices,
            np.zeros([len(edges[feature]) + 1 for feature in feature_indices]),
        )

    def fit_term_tree(term: Term, statistics: np.ndarray) -> tuple[float, np.ndarray]:
        sums = boosting.build_histogram(term.cells(bins), statistics, term.table.size)
        fit_tree = (
            _fit_single_feature_tree if len(term.features) == 1 else _fit_pair_tree
        )
        return fit_tree(sums.reshape(2, *term.table.shape))

    def boost(terms: list[Term]) -> None:
        for term in terms * n_cycles:
            _, values = fit_term_tree(
                term, boosting.compute_residuals_and_weights(logits, labels)
            )
            term.table[:] += learning_rate * values
            logits[:] += learning_rate * values.take(term.cells(bins))

    non_constant_features = [
        feature for feature, bin_edges in enumerate(edges) if len(bin_edges)
    ]
    main_effects = [create_term(feature) for feature in non_constant_features]
    boost(main_effects)
    residual_stats = boosting.compute_residuals_and_weights(logits, labels)
    candidates = [create_term(*pair) for pair in combinations(non_constant_features, 2)]
    interactions = sorted(
        candidates, key=lambda term: -fit_term_tree(term, residual_stats)[0]
    )[:n_pairs]
    boost(interactions)
    return AdditiveModel(edges, intercept, main_effects + interactions)


def _fit_stump(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain of the best split of a 1-D histogram and the leaf value for each bin."""
    gains = boosting.compute_split_gains(sums, _L2_PENALTY)
    split_index = int(gains.argmax()) + 1
    leaf_values = [
        boosting.leaf_value(side.sum(axis=1), _L2_PENALTY)
        for side in np.split(sums, [split_index], 1)
    ]
    return float(gains.max()), np.repeat(
        leaf_values, [split_index, len(gains) - split_index]
    )


def _fit_single_feature_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree on a single feature."""
    split_index = int(boosting.compute_split_gains(sums, _L2_PENALTY)[:-1].argmax()) + 1
    gains, values = zip(*map(_fit_stump, np.split(sums, [split_index], axis=1)))
    return sum(gains), np.concatenate(values)


def _fit_pair_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature at the root and on the other in each child."""
    row_first_tree = _fit_row_first_tree(sums)
    gain, values = _fit_row_first_tree(sums.transpose(0, 2, 1))
    return row_first_tree if row_first_tree[0] >= gain else (gain, values.T)


def _fit_row_first_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    prefix_sums = sums.cumsum(axis=1)
    child_sums = (prefix_sums, prefix_sums[:, -1:] - prefix_sums)
    gains = sum(
        boosting.compute_split_gains(side, _L2_PENALTY).max(axis=1)
        for side in child_sums
    )
    split_row = int(gains.argmax())
    values = [_fit_stump(side[:, split_row])[1] for side in child_sums]
    return float(gains[split_row]), np.repeat(
        values, [split_row + 1, len(gains) - split_row - 1], axis=0
    )
