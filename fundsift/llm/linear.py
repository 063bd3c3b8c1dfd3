"""A small logistic regression, fitted on the driver to a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 300) -> tuple[np.ndarray, float]:
    """(weights, intercept) for rows of ``x`` and targets from 0 to 1, by accelerated gradient descent.

    Without rows the weights are zero and every score is one half.
    """
    if not len(x):
        return np.zeros(x.shape[1]), 0.0
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    scaled = np.column_stack([(x - mean) / scale, np.ones(len(x))]).astype(np.float32)
    size = scaled.shape[1]
    direction = np.ones(size, np.float32)
    for _ in range(20):  # the largest curvature sets the step
        direction = scaled.T @ (scaled @ direction)
        direction /= np.linalg.norm(direction)
    curvature = float(np.linalg.norm(scaled @ direction) ** 2) / 4 + ridge
    penalty = np.append(np.full(size - 1, ridge), 0.0).astype(np.float32)
    weights = ahead = np.zeros(size, np.float32)
    target = target.astype(np.float32)  # one type throughout, or the matrix is converted in every round
    for k in range(rounds):
        error = 1 / (1 + np.exp(-(scaled @ ahead).clip(-30, 30))) - target
        new = ahead - (scaled.T @ error + penalty * ahead) / np.float32(curvature)
        ahead = new + np.float32(k / (k + 3)) * (new - weights)
        weights = new
    found = weights[:-1] / scale
    return found.astype(np.float64), float(weights[-1] - found @ mean)


def scores(x: np.ndarray, weights: np.ndarray, intercept: float) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ weights + intercept).clip(-30, 30)))
