"""Gradient descent for the small models in this package."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run full-batch Adam with a learning rate that decays linearly to zero. The result is deterministic."""
    weights = initial.astype(float)
    first_moment = np.zeros(len(initial))
    second_moment = np.zeros(len(initial))
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= rate * (1 - step / steps) * direction
    return weights
