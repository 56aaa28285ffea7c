"""Flat weight vectors and gradient descent for the small neural networks."""

from collections.abc import Callable, Sequence

import numpy as np


def unflatten(
    weights: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat weight vector into views with the given shapes."""
    end_offsets = np.cumsum([np.prod(shape) for shape in shapes])
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(weights, end_offsets[:-1]), shapes)
    ]


def adam(
    weights: np.ndarray,
    gradient_fn: Callable[[np.ndarray, int], np.ndarray],
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Optimise `weights` with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to 0 for convergence."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(steps):
        gradient = gradient_fn(weights, step)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            first_moment
            / (1 - 0.9 ** (step + 1))
            / (np.sqrt(second_moment / (1 - 0.999 ** (step + 1))) + 1e-6)
        )
        weights = weights - learning_rate * (1 - step / steps) * update
    return weights
