"""Shared training utilities for the small models in this package."""

import numpy as np

_BETAS = (0.9, 0.99)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates a copy of a flat parameter vector."""

    def __init__(self, parameters: np.ndarray, rate: float):
        self.parameters = parameters.copy()
        self._rate, self._steps = rate, 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        beta1, beta2 = _BETAS
        self._steps += 1
        # Keep the moments of unused parameters from decaying into subnormal floats, which are slow.
        gradient += 1e-15
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient * gradient - self._square)
        step_size = (
            self._rate * (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
