"""Logistic regression utilities that let the caller aggregate the loss and gradient."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_loss(margins: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total log loss for ``targets`` in [0, 1] and its gradient w.r.t. ``margins``."""
    return (np.logaddexp(0, margins) - targets * margins).sum(), sigmoid(
        margins
    ) - targets


def minimise(
    objective: Objective, initial_params: np.ndarray, evaluations: int
) -> np.ndarray:
    """Minimise a convex ``objective`` using L-BFGS with backtracking line search.

    The objective is called at most ``evaluations`` times.
    """
    params = initial_params
    history = []
    step_size = 1.0
    loss, gradient = objective(params)
    for _ in range(evaluations - 1):
        step = -step_size * _lbfgs_direction(gradient, history)
        if -(gradient @ step) < 1e-10:
            break
        new_loss, new_gradient = objective(params + step)
        if new_loss > loss + 1e-4 * (gradient @ step):
            step_size /= 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history = [*history[-9:], (step, new_gradient - gradient)]
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    for step, grad_diff in history[-1:]:
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
