"""Adam optimiser for small models stored as NumPy arrays."""

from collections.abc import Sequence

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates weights in place, with a learning rate that decays linearly to zero over `steps`."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int) -> None:
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._rates = enumerate(np.linspace(rate, 0, steps, endpoint=False), 1)

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        timestep, rate = next(self._rates)
        bias_corrected_rate = (
            rate * np.sqrt(1 - SQUARE_DECAY**timestep) / (1 - MEAN_DECAY**timestep)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._moments, gradients
        ):
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
