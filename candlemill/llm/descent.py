"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np

MOMENTUM, MEMORY = 0.8, 0.9


def minimize(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    steps: int,
    rate: float,
    floors: Sequence[float] | None = None,
) -> list[np.ndarray]:
    """Run Adam with the learning rate decaying linearly to zero. ``floors`` sets a lower bound per parameter array."""
    params = [array.astype(np.float64) for array in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(array) for array in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - MEMORY**step)
            / (1 - MOMENTUM**step)
        )
        for i, gradient in enumerate(gradient_fn(*params)):
            first_moments[i] += (1 - MOMENTUM) * (gradient - first_moments[i])
            second_moments[i] += (1 - MEMORY) * (gradient**2 - second_moments[i])
            updated = params[i] - step_size * first_moments[i] / (
                np.sqrt(second_moments[i]) + 1e-8
            )
            params[i] = np.maximum(updated, floors[i]) if floors else updated
    return params
