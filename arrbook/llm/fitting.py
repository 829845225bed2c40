"""Gradient descent for small models trained on labelled datasets of bounded size."""

from collections.abc import Callable, Sequence

import numpy as np


def minimize_adam(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Run full-batch Adam with zero initialization and linear learning rate decay. The result is deterministic.

    ``gradient_fn`` takes one parameter array per shape and returns the loss gradients in the same shapes.
    """
    params, first_moments, second_moments = (
        [np.zeros(shape) for shape in shapes] for _ in range(3)
    )
    for step in range(1, steps + 1):
        for param, m, v, grad in zip(
            params, first_moments, second_moments, gradient_fn(*params)
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            param -= rate * (1 - (step - 1) / steps) * update
    return params
