"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables over binned features: one per feature and one per selected feature pair.
Cyclic boosting adds a shallow tree to each table in turn, fitting the main effects first and then the pairwise
interactions that best explain the residuals.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_BINS = 64
_TREE_DEPTH = 2
_LEARNING_RATE = 0.05
_MAX_BOOSTING_ROUNDS = 200
_EARLY_STOPPING_ROUNDS = 5
_VALIDATION_STRIDE = 5
# Added to each leaf's Hessian to limit the effect of a few mislabelled examples.
_L2_PENALTY = 5.0

Term = tuple[int, ...]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin ``edges`` per feature and log-odds ``tables`` per term, indexed by feature bin."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape ``(num_features, num_rows)``."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[feature] for feature in term)]
        return total

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(self.bins(features)))


def fit_additive(
    features: np.ndarray, labels: np.ndarray, num_interactions: int
) -> AdditiveModel:
    """Fit a model that predicts the probability of label 1. Every fifth row is held out for early stopping."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(
        float(np.log(prior / (1 - prior))),
        [_compute_bin_edges(values) for values in features.T],
        {},
    )
    booster = _Booster(model, features, labels)
    booster.boost([(feature,) for feature in range(features.shape[1])])
    gains = {
        pair: booster.grow(pair)[1]
        for pair in combinations(range(features.shape[1]), 2)
    }
    booster.boost(sorted(gains, key=gains.get, reverse=True)[:num_interactions])
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at quantiles and at the widest gaps, which often separate classes."""
    sorted_values = np.sort(values)
    distinct = np.unique(sorted_values)
    quantiles = np.searchsorted(
        distinct, sorted_values[:: len(sorted_values) // (_BINS * 7 // 8) + 1]
    )
    split_indices = np.union1d(
        quantiles[quantiles < len(distinct) - 1],
        np.argsort(np.diff(distinct))[-(_BINS // 8) :],
    )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


class _Booster:
    """Fits a model's lookup tables in place by gradient boosting."""

    def __init__(
        self, model: AdditiveModel, features: np.ndarray, labels: np.ndarray
    ) -> None:
        self._model, self._labels = model, labels
        self._bins = model.bins(features)
        self._learns = (
            np.arange(len(labels)) % _VALIDATION_STRIDE != _VALIDATION_STRIDE - 1
        )
        self._log_odds = model.log_odds(self._bins)

    def boost(self, terms: list[Term]) -> None:
        """Run cyclic boosting over ``terms`` and keep the tables from the round with the lowest validation loss."""
        tables, best_tables = {}, {}
        best_loss = self._validation_loss()
        best_iteration = 0
        for iteration in range(1, _MAX_BOOSTING_ROUNDS + 1):
            for term in terms:
                step = _LEARNING_RATE * self.grow(term)[0]
                tables[term] = tables.get(term, 0) + step
                self._log_odds += step[tuple(self._bins[feature] for feature in term)]
            if (loss := self._validation_loss()) < best_loss:
                best_loss = loss
                best_iteration = iteration
                best_tables = dict(tables)
            elif iteration - best_iteration >= _EARLY_STOPPING_ROUNDS:
                break
        self._model.tables.update(best_tables)
        self._log_odds = self._model.log_odds(self._bins)

    def grow(self, term: Term) -> tuple[np.ndarray, float]:
        """Fit a tree on the features in ``term`` and return its lookup table and gain."""
        shape = tuple(len(self._model.edges[feature]) + 1 for feature in term)
        flat_bins = np.ravel_multi_index(
            [self._bins[feature] for feature in term], shape
        )
        predicted = sigmoid(self._log_odds)
        derivatives = (self._labels - predicted, predicted * (1 - predicted))
        histograms = (
            np.bincount(flat_bins, self._learns * d, np.prod(shape)).reshape(shape)
            for d in derivatives
        )
        return _fit_tree(*histograms, _TREE_DEPTH)

    def _validation_loss(self) -> float:
        log_odds = self._log_odds[~self._learns]
        labels = self._labels[~self._learns]
        return float((np.logaddexp(0, log_odds) - labels * log_odds).sum())


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[np.ndarray, float]:
    """Split the histograms greedily and return the Newton step for each bin and the total gain of the leaves."""
    total_gradient = gradient.sum()
    total_hessian = hessian.sum()
    leaf_value = total_gradient / (total_hessian + _L2_PENALTY)
    best_gain = leaf_value * total_gradient
    best_split = None
    for axis in range(gradient.ndim if depth else 0):
        other_axes = tuple(other for other in range(gradient.ndim) if other != axis)
        left_gradient = gradient.sum(other_axes).cumsum()[:-1]
        left_hessian = hessian.sum(other_axes).cumsum()[:-1]
        gains = left_gradient**2 / (left_hessian + _L2_PENALTY)
        gains += (total_gradient - left_gradient) ** 2 / (
            total_hessian - left_hessian + _L2_PENALTY
        )
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(gradient.shape, leaf_value), best_gain
    children = zip(np.split(gradient, *best_split), np.split(hessian, *best_split))
    steps, gains = zip(*(_fit_tree(*child, depth - 1) for child in children))
    return np.concatenate(steps, best_split[1]), sum(gains)
