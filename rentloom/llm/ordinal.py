"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix of bounded size.

All grades share one weight vector, which gives each row a score. Ordered thresholds map the score to
grades: the probability of a grade above the ``k``-th is ``sigmoid(score - thresholds[k])``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 1e-6


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of exceeding each threshold, for each score."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal_regression(
    features: SparseMatrix,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
    max_iter: int = 2000,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds that maximize the log-likelihood minus ``penalty`` times the weights' L1 norm.

    ``labels`` holds each row's zero-based grade index, and every grade must occur. Uses accelerated proximal gradient
    descent (FISTA; Beck and Teboulle, 2009) with restarts, scaling each feature's step by its squared column norm.
    """
    cum_counts = np.cumsum(np.bincount(labels))[:-1]
    params = lookahead = np.concatenate(
        [np.zeros(num_features), np.log(cum_counts / (len(labels) - cum_counts))]
    )
    squared_norms = np.bincount(features.columns, features.values**2, num_features) + 1
    scale = np.concatenate([squared_norms, np.full(len(cum_counts), len(labels))])
    penalties = np.concatenate(
        [np.full(num_features, penalty), np.zeros(len(cum_counts))]
    )
    min_gaps = _MIN_THRESHOLD_GAP * np.arange(len(cum_counts))
    step_size = 1.0
    momentum = 1.0

    for _ in range(max_iter):
        loss, gradient = _loss_and_gradient(features, labels, lookahead, num_features)
        step_size *= 1.1
        while True:
            prox_input = lookahead - step_size * gradient / scale
            candidate = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - step_size * penalties / scale, 0
            )
            candidate[num_features:] = (
                np.maximum.accumulate(candidate[num_features:] - min_gaps) + min_gaps
            )
            delta = candidate - lookahead
            quad_term = scale @ delta**2 / (2 * step_size)
            if (
                quad_term < 1e-12
                or _loss_and_gradient(features, labels, candidate, num_features)[0]
                <= loss + gradient @ delta + quad_term
            ):
                break
            step_size /= 2
        if (scale * delta) @ (candidate - params) < 0:
            momentum = 1.0
        previous_momentum = momentum
        momentum = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        params, lookahead = candidate, candidate + (
            previous_momentum - 1
        ) / momentum * (candidate - params)
        if (np.diff(lookahead[num_features:]) <= 0).any():
            lookahead, momentum = params, 1.0
        if quad_term < 1e-7 * (1 + loss):
            break
    return params[:num_features], params[num_features:]


def _loss_and_gradient(
    features: SparseMatrix, labels: np.ndarray, params: np.ndarray, num_features: int
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient at ``params``, the weights followed by the thresholds."""
    scores = features.scores(params[:num_features], len(labels))
    cutpoints = np.concatenate([[-np.inf], params[num_features:], [np.inf]])
    lower_logit = scores - cutpoints[labels]
    upper_logit = scores - cutpoints[labels + 1]
    # Avoid catastrophic cancellation: sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a)).
    gap_factor = -np.expm1(upper_logit - lower_logit)
    loss = (
        np.logaddexp(0, -lower_logit)
        + np.logaddexp(0, upper_logit)
        - np.log(gap_factor)
    ).sum()
    grad_lower = _sigmoid(-lower_logit) + 1 / gap_factor - 1
    grad_upper = -_sigmoid(upper_logit) - 1 / gap_factor + 1
    grad_weights = np.bincount(
        features.columns,
        -(grad_lower + grad_upper)[features.rows] * features.values,
        num_features,
    )
    grad_cutpoints = np.bincount(labels, grad_lower, len(cutpoints)) + np.bincount(
        labels + 1, grad_upper, len(cutpoints)
    )
    return loss, np.concatenate([grad_weights, grad_cutpoints[1:-1]])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
