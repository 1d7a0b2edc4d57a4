"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse, non-negative features.

All grades share one score, ``features @ weights``, and differ only in their threshold:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from typing import NamedTuple

import numpy as np

from railhouse.llm.optimiser import Adam

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_L2_PENALTY = 0.02


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def exceedance(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and threshold. Each row sums to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    features: SparseRows, grades: np.ndarray, penalty: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds to zero-based grades by penalised maximum likelihood.

    Weights are non-negative and L1-regularised by ``penalty``, so most are exactly zero. A small L2
    penalty spreads weight across correlated features. Thresholds are parameterised as the first
    value followed by the log of each gap, which keeps them ordered.
    """
    weights = np.zeros(features.shape[1])
    threshold_params = np.zeros(grades.max(initial=0))
    if not threshold_params.size:
        return weights, threshold_params
    optimiser = Adam(
        {"weights": weights, "spacing": threshold_params},
        _LEARNING_RATE,
        _TRAINING_STEPS,
    )
    for _ in range(_TRAINING_STEPS):
        weight_grad, threshold_grad = gradients(
            features, grades, weights, _thresholds(threshold_params)
        )
        threshold_params_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        optimiser.step(
            {
                "weights": weight_grad + penalty + _L2_PENALTY * weights,
                "spacing": threshold_params_grad,
            }
        )
        np.maximum(weights, 0, out=weights)
    return weights, _thresholds(threshold_params)


def gradients(
    features: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the weights and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    prob_above = _sigmoid(scores - upper)
    prob_below = _sigmoid(lower - scores)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    lower_terms = np.bincount(grades, prob_below + gap_term, len(cutpoints))
    upper_terms = np.bincount(grades + 1, prob_above + gap_term, len(cutpoints))
    return (
        features.transposed_times(prob_above - prob_below),
        (lower_terms - upper_terms)[1:-1],
    )


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
