"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds of a row are an intercept plus one lookup table entry per feature and per selected feature pair.
The tables are trained by cyclic gradient boosting: each cycle updates the tables in turn by fitting a shallow tree
to the residuals over the table's bins and adding its output, scaled by the learning rate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 12

_LEARNING_RATE = 0.1
# L2 regularisation added to each leaf's Hessian, which shrinks leaves with little support.
_RIDGE = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier that sums an intercept and lookup table terms on the log-odds scale."""

    intercept: float
    terms: Sequence[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        contributions = (term.table.ravel()[term.cells(rows)] for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(rows), self.intercept)))

    def to_dict(self) -> dict:
        """Serialise the model to built-in types, as accepted by ``herdpool.models.store.save_model``."""
        terms = [
            {
                "features": term.features,
                "edges": [edges.tolist() for edges in term.edges],
                "table": term.table.tolist(),
            }
            for term in self.terms
        ]
        return {"intercept": self.intercept, "terms": terms}

    @classmethod
    def from_dict(cls, model_dict: dict) -> "AdditiveModel":
        """Deserialise a model from the output of :meth:`to_dict`."""
        terms = [
            Term(
                tuple(term["features"]),
                tuple(map(np.array, term["edges"])),
                np.array(term["table"]),
            )
            for term in model_dict["terms"]
        ]
        return cls(model_dict["intercept"], terms)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, n_cycles: int = 40, n_pairs: int = 6
) -> AdditiveModel:
    """Fit binary (0/1) labels: main effects first, then the interactions that best explain the residuals.

    With no training rows, the model predicts 0.5. With a single class, it predicts the smoothed class prior.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, [])
    log_odds = np.full(len(rows), intercept)
    features = range(rows.shape[1])
    main_effects = [
        _init_term((feature,), [_compute_bin_edges(rows[:, feature], FEATURE_BINS)])
        for feature in features
    ]
    _boost(main_effects, _fit_single_feature_tree, rows, labels, log_odds, n_cycles)

    def score_interaction(term: Term) -> float:
        gradients, curvatures = _build_histograms(
            term, term.cells(rows), labels, log_odds
        )
        return float((gradients * _fit_interaction_tree(gradients, curvatures)).sum())

    coarse_edges = [
        _compute_bin_edges(rows[:, feature], PAIR_BINS) for feature in features
    ]
    candidates = [
        _init_term((a, b), [coarse_edges[a], coarse_edges[b]])
        for a, b in combinations(features, 2)
    ]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:n_pairs]
    _boost(interactions, _fit_interaction_tree, rows, labels, log_odds, n_cycles)
    return AdditiveModel(intercept, main_effects + interactions)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges at the quantiles and at the ``n_bins // 4`` widest gaps, which can separate a rare class.

    Each edge is the midpoint of two adjacent distinct values.
    """
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: n_bins // 4]
    split_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    return Term(
        features,
        tuple(edges),
        np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
    )


def _boost(
    terms: Sequence[Term],
    fit_tree: Callable,
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_cycles: int,
) -> None:
    """Run cyclic gradient boosting, updating the terms' tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, cells_by_term):
            step = _LEARNING_RATE * fit_tree(
                *_build_histograms(term, cells, labels, log_odds)
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and curvature (negative Hessian) of the log-likelihood for each table cell."""
    probabilities = _sigmoid(log_odds)
    weights = labels - probabilities, probabilities * (1 - probabilities)
    return [
        np.bincount(cells, weight, term.table.size).reshape(term.table.shape)
        for weight in weights
    ]


def _fit_single_feature_tree(
    gradients: np.ndarray, curvatures: np.ndarray
) -> np.ndarray:
    """Fit the best tree with two splits on one feature and return its value for each bin."""

    def sum_by_leaf(histogram: np.ndarray) -> np.ndarray:
        cumsum = np.cumsum(histogram)
        return np.array(
            [
                cumsum[lower_splits],
                cumsum[upper_splits] - cumsum[lower_splits],
                cumsum[-1] - cumsum[upper_splits],
            ]
        )

    lower_splits, upper_splits = np.triu_indices(len(gradients))
    best_index, leaf_values = _select_best_tree(
        sum_by_leaf(gradients), sum_by_leaf(curvatures)
    )
    return leaf_values[
        np.searchsorted(
            [lower_splits[best_index], upper_splits[best_index]],
            np.arange(len(gradients)),
        )
    ]


def _fit_interaction_tree(gradients: np.ndarray, curvatures: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return its value for each cell."""

    def sum_by_leaf(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top_right = top_left[:, -1:] - top_left
        bottom_left = top_left[-1:] - top_left
        return np.array(
            [
                top_left,
                top_right,
                bottom_left,
                top_left[-1, -1] - top_left - top_right - bottom_left,
            ]
        ).reshape(4, -1)

    best_index, leaf_values = _select_best_tree(
        sum_by_leaf(gradients), sum_by_leaf(curvatures)
    )
    (row_split, col_split), (row_bins, col_bins) = np.unravel_index(
        best_index, gradients.shape
    ), np.indices(gradients.shape)
    return leaf_values[2 * (row_bins > row_split) + (col_bins > col_split)]


def _select_best_tree(
    gradients: np.ndarray, curvatures: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the index and leaf values of the tree with the highest Newton gain, given a column of leaf sums per tree."""
    leaf_values = gradients / (curvatures + _RIDGE)
    best_index = int((gradients * leaf_values).sum(axis=0).argmax())
    return best_index, leaf_values[:, best_index]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
