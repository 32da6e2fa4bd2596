"""Adam optimiser (Kingma and Ba, 2015) for training small models on a sample."""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]


def minimise(
    parameters: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    steps: int,
    rate: float,
) -> Parameters:
    """Return the parameters after ``steps`` Adam updates, decaying the learning ``rate`` linearly to zero."""
    parameters = {name: value.copy() for name, value in parameters.items()}
    first_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(parameters).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return parameters
