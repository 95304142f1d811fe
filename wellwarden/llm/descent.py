"""Gradient descent for models whose weights fit in memory."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def descend(
    gradient: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    decay: float = 0.0,
    steps: int = 400,
) -> np.ndarray:
    """Run full-batch Adam with optional weight decay and return the final weights."""
    mean = np.zeros_like(weights)
    variance = np.zeros_like(weights)
    for step in range(1, steps + 1):
        grad = gradient(weights) + decay * weights
        mean = 0.9 * mean + 0.1 * grad
        variance = 0.99 * variance + 0.01 * grad**2
        weights = weights - 0.05 * mean / (1 - 0.9**step) / (
            np.sqrt(variance / (1 - 0.99**step)) + 1e-8
        )
    return weights
