"""Shared utilities for the small neural models: weight initialisation, activations and Adam."""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]

_ADAM_BETAS = (0.9, 0.999)


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialise weight matrices in the last two axes, scaled by fan-in to preserve variance."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    result = 0.5 * values
    np.tanh(result, out=result)
    result += 1
    result *= 0.5
    return result


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step using the given gradients."""
        self._steps += 1
        learning_rate *= (1 - _ADAM_BETAS[1] ** self._steps) ** 0.5 / (
            1 - _ADAM_BETAS[0] ** self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (
                gradient * gradient - second_moment
            )
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
