"""Logistic regression for training sets that fit in memory.

Every weight is L2-regularised towards a prior mean, so a solution exists even if the training set is empty,
single-class or perfectly separable.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps a feature matrix to log-odds.
Scorer = Callable[[np.ndarray], np.ndarray]

MAX_STEPS = 50
TOLERANCE = 1e-4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    expected: np.ndarray,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit by Newton's method with step halving and return the intercept followed by one weight per feature."""
    design = np.column_stack([np.ones(len(features)), features])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            np.logaddexp(0, log_odds).sum()
            - labels @ log_odds
            + l2_penalty / 2 * ((weights - expected) ** 2).sum()
        )

    weights = expected.astype(np.float64)
    for _ in range(MAX_STEPS):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - l2_penalty * (weights - expected)
        )
        current_loss = loss(weights)
        while np.abs(step).max() > TOLERANCE and loss(weights + step) > current_loss:
            step /= 2
        weights += step
        if np.abs(step).max() <= TOLERANCE:
            break
    return weights


def fit_numeric(features: np.ndarray, labels: np.ndarray) -> Scorer:
    """Standardise numeric features, fit a model and return its scorer."""
    n_rows = max(len(features), 1)
    mean = features.sum(axis=0, dtype=np.float64) / n_rows
    scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / n_rows) + 0.05
    weights = fit_logistic(
        (features - mean) / scale, labels, np.zeros(features.shape[1] + 1)
    )
    return lambda rows: weights[0] + (rows - mean) / scale @ weights[1:]


def fit_categorical(
    categories: np.ndarray,
    labels: np.ndarray,
    n_categories: int,
    l2_penalty: float = 5.0,
) -> Scorer:
    """Fit one weight per column and category by block coordinate descent over the columns, and return a scorer."""
    intercept = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    weights = np.zeros((categories.shape[1], n_categories))
    log_odds = np.full(len(labels), intercept)
    for _ in range(MAX_STEPS):
        for column_weights, column in zip(weights, categories.T):
            gradient = (
                np.bincount(column, labels - sigmoid(log_odds), n_categories)
                - l2_penalty * column_weights
            )
            # Each example adds at most 1/4 to the Hessian diagonal, so this step never overshoots.
            step = gradient / (
                np.bincount(column, minlength=n_categories) / 4 + l2_penalty
            )
            column_weights += step
            log_odds += step[column]
    return lambda rows: intercept + weights[np.arange(len(weights)), rows].sum(axis=1)
