"""The Adam optimizer (Kingma and Ba, 2015), for the small networks trained in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Adam optimizer that updates the given weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one update, with a step size of about ``learning_rate`` per weight."""
        self._steps += 1
        # Moments are stored unnormalized; scaling and bias correction are applied to the step size.
        mean_scale = (1 - _MEAN_DECAY) / (1 - _MEAN_DECAY**self._steps)
        square_scale = (1 - _SQUARE_DECAY) / (1 - _SQUARE_DECAY**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            # The offset keeps the moments of unused weights from decaying into slow subnormals.
            buffer = np.add(gradient, 1e-15, dtype=param.dtype)
            first_moment *= _MEAN_DECAY
            first_moment += buffer
            second_moment *= _SQUARE_DECAY
            second_moment += np.square(buffer, out=buffer)
            np.sqrt(second_moment, out=buffer)
            buffer += 1e-5
            np.divide(first_moment, buffer, out=buffer)
            buffer *= learning_rate * mean_scale / square_scale**0.5
            param -= buffer
