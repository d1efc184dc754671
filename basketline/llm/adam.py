"""The Adam optimiser (Kingma and Ba, 2015) for parameters stored in a flat array."""

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np


class Adam:
    """Optimiser that updates `parameters` in place, taking one step per loss gradient."""

    def __init__(self, parameters: np.ndarray, rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon terms keep unused moments from decaying into subnormal floats, which are slow.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.001 * (gradient * gradient + 1e-14 - self._square)
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._parameters -= step_size * self._mean / np.sqrt(self._square)


def flat_size(shapes: Sequence[tuple[int, ...]]) -> int:
    return sum(map(math.prod, shapes))


def split_into_views(
    flat_array: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split the array into consecutive views with the given shapes, without copying."""
    bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
    return [
        flat_array[start:end].reshape(shape)
        for (start, end), shape in zip(bounds, shapes)
    ]
