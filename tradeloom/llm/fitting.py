"""Gradient descent for small convex models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_params: int,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) from zero weights, decaying the learning rate linearly towards zero."""
    weights, first_moment, second_moment = np.zeros((3, n_params))
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= rate * (1 - (step - 1) / steps) * direction
    return weights
