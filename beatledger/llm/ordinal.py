"""Cumulative-link ordinal regression on sparse features.

All grades share one score, a weighted sum of the features, and differ only in their thresholds:
P(grade > k) = sigmoid(score - threshold[k]). See McCullagh, "Regression models for ordinal
data", 1980.
"""

from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with `values` at (`rows`, `columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`, which has one entry per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """A fitted model with one weight per feature and ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    lasso: float = 0.3,
    ridge: float = 0.02,
    tolerance: float = 1e-6,
) -> OrdinalModel:
    """Fit zero-based `grades` by maximising the penalised likelihood until convergence.

    Weights are constrained to be non-negative, so features cannot cancel each other out. Uses
    accelerated projected gradient descent over the weights, the first threshold and the gaps
    between consecutive thresholds.
    """
    n_features = features.shape[1]
    n_thresholds = max(int(grades.max()), 1)
    features_t = features.transposed()
    lower_bounds = np.concatenate(
        (np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, _MIN_THRESHOLD_GAP))
    )
    l1_coeffs = np.concatenate((np.full(n_features, lasso), np.zeros(n_thresholds)))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features.times(params[:n_features])
        thresholds = np.concatenate(
            ([-np.inf], np.cumsum(params[n_features:]), [np.inf])
        )
        lower = thresholds[grades]
        upper = thresholds[grades + 1]
        # Avoid catastrophic cancellation by using the identity
        # sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)).
        gap_factor = -np.expm1(lower - upper)
        losses = (
            np.logaddexp(0, lower - scores)
            + np.logaddexp(0, scores - upper)
            - np.log(gap_factor)
        )
        prob_below = _sigmoid(lower - scores)
        prob_above = _sigmoid(scores - upper)
        gap_term = 1 / gap_factor - 1
        threshold_grad = np.bincount(
            grades, sample_weights * (prob_below + gap_term), n_thresholds + 2
        )
        threshold_grad -= np.bincount(
            grades + 1, sample_weights * (prob_above + gap_term), n_thresholds + 2
        )
        gap_grad = np.cumsum(threshold_grad[n_thresholds:0:-1])[::-1]
        gradient = np.concatenate(
            (features_t.times(sample_weights * (prob_above - prob_below)), gap_grad)
        )
        penalty = np.sum((l1_coeffs + ridge / 2 * params) * params)
        return (
            np.sum(sample_weights * losses) + penalty,
            gradient + l1_coeffs + ridge * params,
        )

    # Diagonal preconditioning gives rare features larger steps than common ones.
    support = np.concatenate(
        (features_t.times(np.ones(len(grades))), np.full(n_thresholds, len(grades)))
    )
    preconditioner = 1 / np.sqrt(1 + support)
    params = lookahead = np.concatenate((np.zeros(n_features), np.ones(n_thresholds)))
    loss, step_size, momentum_steps = np.inf, 1.0, 0
    while True:
        lookahead_loss, gradient = loss_and_gradient(lookahead)
        while True:
            candidate = np.maximum(
                lookahead - step_size * preconditioner * gradient, lower_bounds
            )
            delta = candidate - lookahead
            candidate_loss = loss_and_gradient(candidate)[0]
            if (
                candidate_loss
                <= lookahead_loss
                + np.sum(delta * (gradient + delta / (2 * step_size * preconditioner)))
                + 1e-12
            ):
                break
            step_size /= 2
        has_improved = loss - candidate_loss > tolerance * candidate_loss
        if not has_improved and momentum_steps == 0:
            return OrdinalModel(
                candidate[:n_features], np.cumsum(candidate[n_features:])
            )
        momentum_steps = momentum_steps + 1 if has_improved else 0
        lookahead = np.maximum(
            candidate + momentum_steps / (momentum_steps + 3) * (candidate - params),
            lower_bounds,
        )
        params, loss, step_size = candidate, candidate_loss, step_size * 1.2


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
