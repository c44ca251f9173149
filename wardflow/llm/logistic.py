"""Logistic regression on a bounded-size training set prepared by Spark."""

import numpy as np

_MAX_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit maximum a posteriori weights for `targets` in [0, 1], using `counts` as sample weights.

    The weights have a unit-variance Gaussian prior with mean `prior`, so features absent from the
    training data keep their prior weight, and linearly separable data still gives finite weights.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + np.square(weights - prior).sum() / 2

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + weights - prior
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
