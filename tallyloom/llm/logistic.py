"""Logistic regression on a small table of distinct feature vectors, with counts pre-aggregated in Spark."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit weights by Newton's method from per-row sample ``counts`` and (possibly fractional) ``positives``.

    The L2 ``penalty`` shrinks the weights toward ``prior``, so the solution is unique even for separable or empty data.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + penalty / 2 * np.sum((weights - prior) ** 2)
        )

    weights = prior.astype(np.float64)
    while True:
        probs = sigmoid(features @ weights)
        prev_loss = loss(weights)
        gradient = features.T @ (counts * probs - positives) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights = weights - step
        if not prev_loss - loss(weights) > 1e-12 * (1 + prev_loss):
            return weights
