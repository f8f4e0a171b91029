"""Fit a cumulative-logit (ordinal regression) model with sparse, non-negative weights on a bounded training set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_STEPS = 600
INITIAL_LEARNING_RATE = 0.3
MOMENTUM, SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.n_columns
        )


def compute_exceedance_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseMatrix, grades: np.ndarray, l1_penalty: float = 0.5
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the log-likelihood minus `l1_penalty` times the sum of weights.

    Thresholds are parameterized as the first threshold and the logs of the gaps, which keeps them ordered. The
    optimizer is full-batch projected Adam, so the fit is deterministic.
    """
    n_weights = features.n_columns
    n_thresholds = int(grades.max())
    params = np.zeros(n_weights + n_thresholds)
    weights = params[:n_weights]
    threshold_params = params[n_weights:]
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, N_STEPS + 1):
        cutpoints = np.concatenate(
            [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
        )
        scores = features.times(weights)
        p_at_least = _sigmoid(scores - cutpoints[grades])
        p_above = _sigmoid(scores - cutpoints[grades + 1])
        # The likelihood, p_at_least - p_above, factors as p_at_least * (1 - p_above) * (1 - exp(-gap)),
        # where gap is the distance between the grade's two cutpoints.
        gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
        threshold_grad = (
            np.bincount(grades, 1 - p_at_least + gap_term, n_thresholds + 1)[1:]
            - np.bincount(grades, p_above + gap_term, n_thresholds + 1)[:-1]
        )
        threshold_params_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        gradient = np.concatenate(
            [
                features.transposed_times(p_at_least + p_above - 1) + l1_penalty,
                threshold_params_grad,
            ]
        )

        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SCALE_MEMORY) * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + 1e-8)
        )
        params -= INITIAL_LEARNING_RATE * (1 - step / N_STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return weights, _decode_thresholds(threshold_params)


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[:1], np.exp(threshold_params[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
