"""A gated recurrent unit in numpy: a window forward, and back through time.

Sequences run side by side in lanes. ``gates`` holds what the inputs add to
the update, reset and candidate gates; ``keep`` is 0 where a lane starts a new
sequence, so the state never leaks from one text into the next.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, written with tanh so that large values don't overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def forward(gates: np.ndarray, state: np.ndarray, keep: np.ndarray, recurrent: np.ndarray,
            trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """States of every step and the last state.

    gates: (steps, lanes, 3 * hidden); state: (lanes, hidden); keep: (steps,
    lanes); recurrent: (hidden, 3 * hidden). ``trace`` gets what ``backward``
    needs.
    """
    steps, lanes, _ = gates.shape
    hidden = state.shape[1]
    states = np.empty((steps, lanes, hidden), np.float32)
    for t in range(steps):
        before = state * keep[t][:, None]
        inner = before @ recurrent
        both = sigmoid(gates[t, :, :2 * hidden] + inner[:, :2 * hidden])
        update, reset = both[:, :hidden], both[:, hidden:]
        new = np.tanh(gates[t, :, 2 * hidden:] + reset * inner[:, 2 * hidden:])
        state = new + update * (before - new)
        states[t] = state
        if trace is not None:
            trace.append((before, inner[:, 2 * hidden:], update, reset, new))
    return states, state


def backward(grad: np.ndarray, keep: np.ndarray, recurrent: np.ndarray,
             trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and the recurrent weights.

    ``grad``: the loss's gradient by the state of each step. The gradient stops
    at the start of the window (truncated backpropagation).
    """
    steps, lanes, hidden = grad.shape
    by_gates = np.empty((steps, lanes, 3 * hidden), np.float32)
    by_recurrent = np.zeros_like(recurrent)
    carried = np.zeros((lanes, hidden), np.float32)
    inner_grad = np.empty((lanes, 3 * hidden), np.float32)
    for t in range(steps - 1, -1, -1):
        before, inner, update, reset, new = trace[t]
        total = grad[t] + carried
        by_new = total * (1 - update) * (1 - new * new)
        inner_grad[:, :hidden] = total * (before - new) * update * (1 - update)
        inner_grad[:, hidden:2 * hidden] = by_new * inner * reset * (1 - reset)
        by_gates[t, :, :2 * hidden] = inner_grad[:, :2 * hidden]
        by_gates[t, :, 2 * hidden:] = by_new
        inner_grad[:, 2 * hidden:] = by_new * reset
        by_recurrent += before.T @ inner_grad
        carried = (total * update + inner_grad @ recurrent.T) * keep[t][:, None]
    return by_gates, by_recurrent


class Adam:
    """Adam steps on a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def apply(self, grads: dict[str, np.ndarray]) -> None:
        """One step; a gradient longer than 1 is scaled to length 1 first."""
        self.step += 1
        length = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        scale = 1 / max(1.0, length)
        rate = self.rate * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for name, grad in grads.items():
            grad = grad * scale
            self.mean[name] += 0.1 * (grad - self.mean[name])
            self.square[name] += 0.001 * (grad * grad - self.square[name])
            self.weights[name] -= rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)


def sums_by(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Rows summed by their index, for gradients of looked-up inputs."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    order = np.argsort(index, kind="stable")
    ordered = index[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else []
    if len(ordered):
        out[ordered[starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return out
