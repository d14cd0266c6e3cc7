"""Deterministic gradient descent for fitting small models to aggregated data."""

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    *,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly toward zero, clipping weights to a minimum of ``floor``."""
    weights = initial_weights.astype(float)
    first_moment = np.zeros(len(initial_weights))
    second_moment = np.zeros(len(initial_weights))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-12)
        )
        weights = np.maximum(
            weights - rate * (1 - step / (steps + 1)) * direction, floor
        )
    return weights
