"""Gradient descent for the small classifiers."""

from collections.abc import Callable

import numpy as np


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    rate: float,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
        params -= rate * (1 - step / num_steps) * first_moment / (1 - 0.9**step) / rms
    return params
