"""A small logistic calibration of scores on the driver, for a handful of features."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights (one per feature, then the bias) by Newton's method on smoothed labels.

    With one class only, the weights are 0 and the bias gives the smoothed share of 1.
    """
    n, ones = len(labels), float(np.sum(labels))
    high, low = (ones + 1) / (ones + 2), 1 / (n - ones + 2)
    target = np.where(np.asarray(labels) > 0, high, low)
    weights = np.zeros(features.shape[1] + 1)
    if ones in (0, n):
        share = (ones + 1) / (n + 2)
        weights[-1] = np.log(share / (1 - share))
        return weights
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.c_[(features - mean) / scale, np.ones(n)]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
        gradient = x.T @ (p - target) + ridge * n * weights
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * n * np.eye(len(weights))
        change = np.linalg.solve(hessian, gradient)
        weights -= change
        if np.abs(change).max() < 1e-9:
            break
    weights[:-1] /= scale
    weights[-1] -= weights[:-1] @ mean
    return weights


def apply_logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -40, 40)))
