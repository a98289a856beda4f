"""Logistic regression on a small table of count-weighted examples."""

from math import log

import numpy as np

_MAX_STEPS = 200


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: float) -> float:
    """Return the log odds of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit logistic regression coefficients with Newton's method, weighting rows of ``features`` by ``counts``.

    Targets may be probabilities. An L2 ``penalty`` shrinks the coefficients towards ``prior``, so the result
    equals ``prior`` if there are no rows.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return counts @ (
            np.logaddexp(0, log_odds) - targets * log_odds
        ) + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights
