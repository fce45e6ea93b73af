"""Fit linear classifiers on a bounded sample with Newton's method. The last weight is the bias."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_STEPS = 50

# Maps margins to the per-example loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Fit a support vector machine with squared hinge loss and per-example costs."""
    signs = np.where(labels, 1.0, -1.0)

    def loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - signs * margins, 0)
        return costs * slack**2, -2 * costs * slack * signs, 2 * costs * (slack > 0)

    return _minimise(features, loss, penalty=1.0)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression on targets between 0 and 1."""

    def loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = sigmoid(margins)
        return (
            np.logaddexp(0, margins) - targets * margins,
            probs - targets,
            probs * (1 - probs),
        )

    return _minimise(features, loss, penalty)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights mapping margin columns to log-odds, using Platt scaling with smoothed targets."""
    n_positive = np.count_nonzero(labels)
    targets = np.where(
        labels, 1 - 1 / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    return fit_logistic(margins, targets, penalty=1e-3)


def _minimise(features: np.ndarray, loss: Loss, penalty: float) -> np.ndarray:
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-4)

    def objective(weights: np.ndarray) -> float:
        return loss(design @ weights)[0].sum() + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge))
    for _ in range(MAX_STEPS):
        _, loss_grad, loss_hess = loss(design @ weights)
        weighted_design = design[loss_hess > 0] * np.sqrt(
            loss_hess[loss_hess > 0, None]
        )
        gradient = loss_grad @ design + ridge * weights
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        current_objective = objective(weights)
        if gradient @ step < 1e-9 * (1 + current_objective):
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights
