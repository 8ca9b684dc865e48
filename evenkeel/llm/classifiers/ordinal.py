"""Cumulative-link ordinal regression on sparse binary features (McCullagh, 1980).

A row's latent score is the sum of its feature weights, and ``P(grade > k) = sigmoid(score - threshold[k])``.
All grades share the weights and the thresholds are increasing, so the cumulative probabilities are monotonic.
"""

import numpy as np

from evenkeel.llm.classifiers.additive import sigmoid
from evenkeel.llm.common.arrays import parent_indices, segmented_sum

_STEPS = 600
_LEARNING_RATE = 0.1
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each row and each threshold ``k``."""
    return sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    feature_indices: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    num_features: int,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximising the L1-penalised log likelihood with proximal Adam.

    Args:
        feature_indices, offsets: each row's active features in CSR layout, with indices below ``num_features``.
        grades: consecutive integer labels starting at 0. Each must occur at least once.
        l1_penalty: L1 regularisation strength, in log likelihood per unit of weight.
    """
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / max(len(grades), 1)
    if not len(cumulative_probs):
        return np.zeros(num_features), np.empty(0)
    # Optimise the first threshold directly and the rest as log increments, so the thresholds stay ordered.
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        [
            np.zeros(num_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights, levels = np.split(parameters, [num_features])
    row_indices = parent_indices(offsets)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        score_grad, level_grad = _compute_gradients(
            segmented_sum(weights[feature_indices], offsets), levels, grades
        )
        gradient = np.concatenate(
            [
                np.bincount(feature_indices, score_grad[row_indices], num_features),
                level_grad,
            ]
        )
        first_moment += (1 - _ADAM_BETA1) * (gradient - first_moment)
        second_moment += (1 - _ADAM_BETA2) * (gradient**2 - second_moment)
        step_sizes = (
            _LEARNING_RATE
            * min(1, 2 - 2 * step / _STEPS)
            / (np.sqrt(second_moment / (1 - _ADAM_BETA2**step)) + 1e-3)
        )
        parameters += step_sizes * first_moment
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes[:num_features] * l1_penalty, 0
        )
    return weights, _levels_to_thresholds(levels)


def _levels_to_thresholds(levels: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(levels[0], np.exp(levels[1:])))


def _compute_gradients(
    scores: np.ndarray, levels: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the log likelihood with respect to ``scores`` and ``levels``.

    A grade between the thresholds ``a`` and ``b`` has probability ``sigmoid(s - a) sigmoid(b - s) (1 - exp(a - b))``.
    """
    bounds = np.concatenate([[-np.inf], _levels_to_thresholds(levels), [np.inf]])
    prob_below = sigmoid(bounds[grades] - scores)
    prob_above = sigmoid(scores - bounds[grades + 1])
    threshold_grad = (
        np.bincount(grades, prob_above)[:-1] - np.bincount(grades, prob_below)[1:]
    )
    level_grad = np.cumsum(threshold_grad[::-1])[::-1]
    gaps = np.exp(levels[1:])
    level_grad[1:] = gaps * (
        level_grad[1:] - np.bincount(grades)[1:-1] * np.exp(-gaps) / np.expm1(-gaps)
    )
    return prob_below - prob_above, level_grad
