"""Logistic regression and calibration for a sample that fits in memory."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-6


class LinearModel(NamedTuple):
    """A linear model that maps features to log-odds."""

    slopes: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.slopes + self.intercept


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> LinearModel:
    """Minimize the weighted log loss plus an L2 penalty, running Newton's method to convergence."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)

    def loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty @ coefs**2 / 2
        )

    coefs = np.zeros(design.shape[1])
    while True:
        predicted = sigmoid(design @ coefs)
        prev_loss = loss(coefs)
        gradient = (weights * (predicted - targets)) @ design + penalty * coefs
        weighted_design = (
            design * np.sqrt(weights * predicted * (1 - predicted))[:, None]
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        while loss(coefs - step) > prev_loss:
            step /= 2
        coefs -= step
        if not prev_loss - loss(coefs) > _TOLERANCE * (1 + prev_loss):
            return LinearModel(coefs[:-1], float(coefs[-1]))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling on held-out score columns. Label smoothing keeps the coefficients finite.

    A column with a negative slope is treated as noise and gets zero weight.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    model = fit_logistic(scores, targets, np.ones(len(labels)), ridge=1e-3)
    is_nonnegative = model.slopes >= 0
    return model if is_nonnegative.all() else calibrate(scores * is_nonnegative, labels)
