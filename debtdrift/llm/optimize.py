"""Minimize a smooth loss over a model's weights."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_CONVERGENCE_TOLERANCE = 1e-7


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    max_iter: int,
) -> np.ndarray:
    """Minimize a convex loss with L-BFGS, starting from zero, and return the weights."""
    weights = np.zeros(num_weights)
    loss, gradient = loss_and_gradient(weights)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_newton_direction(gradient, history)
        while -gradient @ step > _CONVERGENCE_TOLERANCE * loss:
            new_loss, new_gradient = loss_and_gradient(weights + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            return weights
        history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    return weights


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
