"""Fitting linear models on the driver, on the features of a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def descend(start: np.ndarray, gradient: Callable[[np.ndarray], np.ndarray], steps: int = 300,
            rate: float = 0.1) -> np.ndarray:
    """Minimise by gradient steps whose size adapts to each parameter (Adam) and shrinks to zero."""
    at, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for i in range(1, steps + 1):
        g = gradient(at)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        at -= rate * (1 - (i - 1) / steps) * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return at


def fit_logistic(x: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights and intercept (last) for targets from 0 to 1."""
    total = max(float(weight.sum()), 1e-9)

    def gradient(w: np.ndarray) -> np.ndarray:
        off = (sigmoid(x @ w[:-1].astype(x.dtype) + w[-1]) - target) * weight / total
        return np.append(off.astype(x.dtype) @ x + penalty * w[:-1], off.sum())

    return descend(np.zeros(x.shape[1] + 1), gradient)
