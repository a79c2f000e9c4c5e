"""Gradient descent for the small models that are trained here."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def descend(weights: list[np.ndarray], slopes: Callable[[list[np.ndarray]], list[np.ndarray]], steps: int, rate: float = 0.05) -> None:
    """Adjust the weights in place by Adam, with a step size that falls to nothing."""
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        size = rate * (1 - step / (steps + 1))
        for w, slope, m, s in zip(weights, slopes(weights), mean, square):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            w -= size * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
