"""Cumulative-link ordinal regression (McCullagh, 1980): ``P(grade > k) = sigmoid(weights . x - thresholds[k])``.

All grades share one weight vector, and the thresholds are increasing, so the probabilities are always consistent.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5
# The second derivative of an average row's loss near the optimum, where most rows are predicted well.
_TYPICAL_CURVATURE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format: row ``i`` spans ``offsets[i]:offsets[i + 1]`` in ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros(len(self.offsets) - 1)
        terms = weights.astype(np.float32, copy=False)[self.columns]
        terms *= self.values
        sums[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return sums

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return the sum of each of the ``width`` columns, weighted by ``row_weights``."""
        terms = np.repeat(row_weights.astype(np.float32), np.diff(self.offsets))
        terms *= self.values
        sums = np.zeros(width, np.float32)
        np.add.at(sums, self.columns, terms)
        return sums.astype(np.float64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: SparseRows, labels: np.ndarray, spread: np.ndarray, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP weights and thresholds, given a Gaussian weight prior with standard deviations ``spread``.

    ``labels`` holds each row's zero-based grade index, and must have at least two distinct values and no gaps.
    """
    n_features = len(spread)
    n_thresholds = int(labels.max())

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Build increasing thresholds from an unconstrained first value and positive softplus increments."""
        return np.cumsum(
            np.concatenate(
                [
                    params[n_features : n_features + 1],
                    np.logaddexp(0, params[n_features + 1 :]) + _TOLERANCE,
                ]
            )
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = features.times(params[:n_features] * spread)
        edges = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        lower_margin = scores - edges[labels]
        upper_margin = edges[labels + 1] - scores
        gap = np.diff(edges)[labels]
        # A grade's probability, sigmoid(lower_margin) - sigmoid(-upper_margin), factors into
        # sigmoid(lower_margin) * sigmoid(upper_margin) * gap_factor.
        gap_factor = -np.expm1(-gap)
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        ).sum()
        prob_below = sigmoid(-lower_margin)
        prob_above = sigmoid(-upper_margin)
        gap_term = np.exp(-gap) / gap_factor
        threshold_grad = (
            np.bincount(labels, prob_below + gap_term)[1:]
            - np.bincount(labels, prob_above + gap_term)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], sigmoid(params[n_features + 1 :])]
        )
        weight_grad = (
            features.column_sums(prob_above - prob_below, n_features) * spread
            + params[:n_features]
        )
        return loss + params[:n_features] @ params[:n_features] / 2, np.concatenate(
            [weight_grad, increment_grad]
        )

    # Curvature is much higher for frequent features than rare ones; diagonal preconditioning saves most iterations.
    squared_norms = (
        features._replace(values=features.values**2).column_sums(
            np.ones(len(labels)), n_features
        )
        * spread**2
    )
    hessian_diag = 1 + _TYPICAL_CURVATURE * np.concatenate(
        [squared_norms, np.full(n_thresholds, len(labels))]
    )
    best_params = _minimize_lbfgs(loss_and_gradient, 1 / hessian_diag, max_steps)
    return best_params[:n_features] * spread, compute_thresholds(best_params)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    preconditioner: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS from zero, using a diagonal preconditioner and backtracking line search."""
    params = np.zeros(len(preconditioner))
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(step @ direction / curvature)
            direction -= alphas[-1] * grad_delta
        direction *= preconditioner
        if history:
            _, grad_delta, curvature = history[-1]
            direction *= curvature / (grad_delta * preconditioner @ grad_delta)
        for (step, grad_delta, curvature), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            direction += (alpha - grad_delta @ direction / curvature) * step

        while (expected_decrease := -gradient @ direction) > _TOLERANCE * loss:
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction /= 2
        else:
            return params
        grad_delta = new_gradient - gradient
        if (curvature := direction @ grad_delta) > 0:
            history.append((direction, grad_delta, curvature))
        params = params + direction
        loss = new_loss
        gradient = new_gradient
    return params
