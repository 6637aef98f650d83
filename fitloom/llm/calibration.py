"""Lightweight probability calibration models, fitted on a bounded sample of raw scores."""

from dataclasses import dataclass

import numpy as np

MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-10


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray | float = 1.0,
    ridge: float = 1.0,
) -> np.ndarray:
    """Fit L2-regularized logistic regression coefficients to weighted targets in [0, 1]."""

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = np.sum(weights * (np.logaddexp(0, log_odds) - targets * log_odds))
        return log_loss + ridge * coefficients @ coefficients / 2

    coefficients = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        current_loss = compute_loss(coefficients)
        gradient = (weights * (probs - targets)) @ features + ridge * coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(gradient)), gradient)
        if gradient @ step <= TOLERANCE * (1 + current_loss):
            return coefficients
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
    raise ArithmeticError(f"The fit did not converge in {MAX_NEWTON_STEPS} steps.")


@dataclass(frozen=True)
class IsotonicCurve:
    """Non-decreasing score-to-probability curve, linear between knots and constant beyond them."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, score: float) -> float:
        return float(np.interp(score, self.scores, self.probabilities))


def fit_isotonic_curve(scores: np.ndarray, labels: np.ndarray) -> IsotonicCurve:
    """Fit an isotonic regression of binary labels on scores using pool adjacent violators (PAVA).

    Labels are Laplace-smoothed first so small samples never produce probabilities of 0 or 1.
    Empty input yields a constant probability of 0.5.
    """
    if not len(scores):
        return IsotonicCurve(np.zeros(1), np.full(1, 0.5))
    num_positives = labels.sum()
    targets = np.where(
        labels, 1 - 1 / (num_positives + 2), 1 / (len(labels) - num_positives + 2)
    )
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    blocks = []
    for block in np.column_stack(
        [unique_scores * counts, np.bincount(inverse, targets), counts]
    ):
        while (
            blocks and blocks[-1][1] / blocks[-1][2] >= block[1] / block[2] - TOLERANCE
        ):
            block = block + blocks.pop()
        blocks.append(block)
    score_sums, target_sums, counts = np.transpose(blocks)
    return IsotonicCurve(score_sums / counts, target_sums / counts)
