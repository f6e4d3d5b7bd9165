"""Optimiser for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
        denom = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
        params -= (
            rate
            * (1 - step / (steps + 1))
            * first_moment
            / (1 - _MEAN_DECAY**step)
            / denom
        )
    return params
