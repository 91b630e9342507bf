"""A small bidirectional LSTM that labels every item of a sequence, in numpy.

Sequences of different length run side by side: they are sorted by length, and
every time step works on those that are still going.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BidirectionalLstm:
    """Probability that an item belongs, from all items before and after it."""

    def __init__(self, inputs: int, hidden: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for way in ("forward", "backward"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.1, (inputs, 4 * hidden))
            self.weights[f"{way}_state"] = rng.normal(0, 0.1, (hidden, 4 * hidden))
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
        self.weights["out"], self.weights["out_bias"] = rng.normal(0, 0.1, 2 * hidden), np.zeros(1)

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction for x (time, sequence, input); masked steps keep the state."""
        n, h = self.hidden, np.zeros((x.shape[1], self.hidden), x.dtype)
        c, out, tape = h, np.zeros((*x.shape[:2], n), x.dtype), []
        drive = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        for t in range(len(x)) if way == "forward" else reversed(range(len(x))):
            z = drive[t] + h @ self.weights[f"{way}_state"]
            i, f, o, g = _sigmoid(z[:, :n]), _sigmoid(z[:, n:2 * n]), _sigmoid(z[:, 2 * n:3 * n]), np.tanh(z[:, 3 * n:])
            m = mask[t][:, None]
            new_c = m * (f * c + i * g) + (1 - m) * c
            squashed = np.tanh(new_c)
            new_h = m * o * squashed + (1 - m) * h
            tape.append((t, i, f, o, g, h, c, squashed, m))
            h, c = new_h, new_c
            out[t] = h
        return out, tape

    def probabilities(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(way, x, mask)[0] for way in ("forward", "backward")], 2)
        return _sigmoid(states @ self.weights["out"] + self.weights["out_bias"])

    def _gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        runs = {way: self._run(way, x, mask) for way in ("forward", "backward")}
        states = np.concatenate([runs["forward"][0], runs["backward"][0]], 2)
        error = (_sigmoid(states @ self.weights["out"] + self.weights["out_bias"]) - labels) * mask / mask.sum()
        slopes = {"out": np.einsum("ts,tsh->h", error, states), "out_bias": error.sum(keepdims=True)[0]}
        n = self.hidden
        for way, part in (("forward", slice(0, n)), ("backward", slice(n, 2 * n))):
            back, state = error[:, :, None] * self.weights["out"][part], self.weights[f"{way}_state"]
            dh = dc = np.zeros((x.shape[1], n))
            dz_all, d_state = np.zeros((*x.shape[:2], 4 * n)), np.zeros_like(state)
            for t, i, f, o, g, h, c, squashed, m in reversed(runs[way][1]):
                dh = dh + back[t]
                d_cell = m * dh * o * (1 - squashed ** 2) + dc
                live = m * d_cell
                dz = np.concatenate([live * g * i * (1 - i), live * c * f * (1 - f), m * dh * squashed * o * (1 - o), live * i * (1 - g ** 2)], 1)
                dz_all[t] = dz
                d_state += h.T @ dz
                dh = dz @ state.T + (1 - m) * dh
                dc = live * f + (1 - m) * d_cell
            slopes[f"{way}_in"] = np.einsum("tsi,tsz->iz", x, dz_all, optimize=True)
            slopes[f"{way}_state"], slopes[f"{way}_bias"] = d_state, dz_all.sum((0, 1))
        return slopes

    def single(self) -> BidirectionalLstm:
        """The model with weights in single precision, for labelling."""
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        return self

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], rounds: int, rate: float = 0.01) -> None:
        """Adam over (x, mask, labels) batches."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, steps = 0, rounds * len(batches)
        for _ in range(rounds):
            for batch in batches:
                step += 1
                pace = rate * (1 - 0.95 * step / steps)
                for k, slope in self._gradients(*batch).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    spread[k] = 0.99 * spread[k] + 0.01 * slope ** 2
                    self.weights[k] = self.weights[k] - pace * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
