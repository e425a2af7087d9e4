"""Helpers for storing named float32 weights in a flat vector, and an Adam optimiser."""

import math
from collections.abc import Mapping

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def count_weights(shapes: Shapes) -> int:
    return sum(map(math.prod, shapes.values()))


def named_views(vector: np.ndarray, shapes: Shapes) -> dict[str, np.ndarray]:
    """Split a flat vector into named, reshaped views that share its memory."""
    parts = np.split(
        vector, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


class Adam:
    """Adam optimiser that updates a weight vector in place (Kingma and Ba, 2015)."""

    def __init__(self, vector: np.ndarray) -> None:
        self._vector, self._n_steps = vector, 0
        self._sum = np.zeros_like(vector)
        self._square_sum = np.zeros_like(vector)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._n_steps += 1
        # The offset keeps the moments of unused weights from decaying into slow subnormal floats.
        update = gradient + 1e-15
        self._sum *= 0.9
        self._sum += update
        self._square_sum *= 0.99
        self._square_sum += np.square(update, out=update)
        np.sqrt(self._square_sum, out=update)
        update += 1e-7
        # The sums are 10x the first moment and 100x the second; the factors cancel in m / sqrt(v).
        step_size = (
            learning_rate
            * math.sqrt(1 - 0.99**self._n_steps)
            / (1 - 0.9**self._n_steps)
        )
        self._vector -= step_size * np.divide(self._sum, update, out=update)
