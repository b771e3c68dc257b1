"""A small bidirectional LSTM in numpy that labels every element of a sequence."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each padded sequence of ``x[time, row]`` in reverse order; padding stays at the end."""
    time = np.arange(len(x))[:, None]
    return np.take_along_axis(x, np.where(time < lengths, lengths - 1 - time, time)[..., None], 0)


class Labeller:
    """Reads sequences in both directions and gives each element the log-odds of the positive label.

    The output layer sees the hidden states of both directions and the element itself.
    """

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"out": rng.normal(0, 0.1, (2 * hidden + inputs, 1)), "bias": np.zeros(1)}
        for side in "fb":
            self.weights |= {f"{side}x": rng.normal(0, 0.3, (inputs, 4 * hidden)),
                             f"{side}h": rng.normal(0, 0.2, (hidden, 4 * hidden)), f"{side}b": np.repeat([0.0, 1.0, 0.0, 0.0], hidden)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states over time, and what the backward pass needs."""
        gates_x = x @ self.weights[f"{side}x"] + self.weights[f"{side}b"]
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        states, steps, n = np.empty((*x.shape[:2], self.hidden), np.float32), [], self.hidden
        for t in range(len(x)):
            z = gates_x[t] + h @ self.weights[f"{side}h"]
            take, keep, show = np.split(_sigmoid(z[:, : 3 * n]), 3, axis=1)
            new = np.tanh(z[:, 3 * n :])
            before, last = c, h
            c = keep * before + take * new
            h = show * np.tanh(c)
            states[t] = h
            steps.append((take, keep, show, new, before, c, last))
        return states, steps

    def _learn(self, side: str, x: np.ndarray, steps: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction from the slopes of its hidden states."""
        dh = dc = np.zeros_like(slope[0])
        dz, recurrent = np.empty((*slope.shape[:2], 4 * self.hidden), np.float32), self.weights[f"{side}h"]
        dw = np.zeros_like(recurrent)
        for t in reversed(range(len(x))):
            take, keep, show, new, before, c, last = steps[t]
            dh = dh + slope[t]
            squashed = np.tanh(c)
            dc = dc + dh * show * (1 - squashed**2)
            dz[t] = np.concatenate((dc * new * take * (1 - take), dc * before * keep * (1 - keep),
                                    dh * squashed * show * (1 - show), dc * take * (1 - new**2)), axis=1)
            dw += last.T @ dz[t]
            dh, dc = dz[t] @ recurrent.T, dc * keep
        return {f"{side}x": np.tensordot(x, dz, ((0, 1), (0, 1))), f"{side}h": dw, f"{side}b": dz.sum((0, 1))}

    def log_odds(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For padded input ``x[time, row, feature]``."""
        both = np.concatenate((self._read("f", x)[0], _turned(self._read("b", _turned(x, lengths))[0], lengths), x), axis=2)
        return (both @ self.weights["out"] + self.weights["bias"])[..., 0]

    def fit(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.02) -> None:
        """Adam on the logistic loss, with a rate that falls to zero; ``labels[time, row]`` is 0 or 1."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        rng, step, steps = np.random.default_rng(1), 0, epochs * -(-x.shape[1] // batch)
        for _ in range(epochs):
            order = rng.permutation(x.shape[1])
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                n = lengths[rows]
                own = x[: n.max(), rows]
                back = _turned(own, n)
                (front_h, front), (back_h, behind) = self._read("f", own), self._read("b", back)
                both = np.concatenate((front_h, _turned(back_h, n), own), axis=2)
                odds = (both @ self.weights["out"] + self.weights["bias"])[..., 0]
                inside = np.arange(len(own))[:, None] < n
                error = ((_sigmoid(odds) - labels[: n.max(), rows]) * inside / inside.sum())[..., None].astype(np.float32)
                slope = error @ self.weights["out"].T
                slopes = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "bias": error.sum((0, 1))}
                slopes |= self._learn("f", own, front, slope[..., : self.hidden])
                slopes |= self._learn("b", back, behind, _turned(slope[..., self.hidden : 2 * self.hidden], n))
                step += 1
                for k, g in slopes.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    self.weights[k] -= rate * (1 - (step - 1) / steps) * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
