"""The Adam optimiser used to train the small models in this package."""

from collections.abc import Mapping

import numpy as np


class Adam:
    """Adam (Kingma and Ba, 2015) with linear learning rate decay to zero over ``steps``."""

    def __init__(self, parameters: Mapping[str, np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Update the parameters in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._taken)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._taken))
            self._parameters[name][...] -= learning_rate * mean / (rms + 1e-8)
