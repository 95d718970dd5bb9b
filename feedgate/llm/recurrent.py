"""A bidirectional gated recurrent network with attention pooling, forward and backward in numpy.

A word enters as two vectors side by side: one for the whole word, and the sum of one for each
of its character runs (its first 4 bytes, and every 4 bytes in a row), so unknown words are read
by their characters. Both kinds are looked up in hashed tables. Gates and states are squashed by
x / (1 + |x|), which has the shape of the usual functions at a fraction of their cost.
"""

from __future__ import annotations

import numpy as np

from feedgate.llm.common import mix64
from feedgate.llm.words import BYTE_CODES, Words

WORD_ROWS, RUN_ROWS = 1 << 14, 1 << 16
WORD_SIZE, RUN_SIZE, HIDDEN = 8, 16, 12
LETTERS = np.array([b for b in range(256) if b >= 128 or chr(b).isalnum()])
STOPS = ~np.isin(np.arange(256), LETTERS)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Vocabulary:
    """The different words of a slice of texts, as rows of the two hashed tables."""

    def __init__(self, words: Words):
        codes, first, self.of_word = np.unique(words.codes, return_index=True, return_inverse=True)
        self.rows = (codes % np.uint64(WORD_ROWS)).astype(np.int64)
        starts, lengths = words.starts[first], (words.ends - words.starts)[first]
        byte = np.concatenate([BYTE_CODES[words.data], np.zeros(8, np.uint64)])
        long = np.flatnonzero(lengths >= 3)
        runs, owners = [self._run(byte, starts[long], 4, salt=4)], [long]
        inner = np.maximum(0, lengths - 3)
        owner = np.repeat(np.arange(len(lengths)), inner)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner)
        runs.append(self._run(byte, starts[owner] + offset, 4, salt=9))
        owners.append(owner)
        order = np.argsort(np.concatenate(owners), kind="stable")
        self.runs = np.concatenate(runs)[order]
        counts = np.bincount(np.concatenate(owners), minlength=len(lengths)) if len(order) else np.zeros(0, int)
        self.has_runs = np.flatnonzero(counts)
        self.run_starts = (np.cumsum(counts) - counts)[self.has_runs]
        self.run_counts = counts[self.has_runs]

    @staticmethod
    def _run(byte: np.ndarray, at: np.ndarray, n: int, salt: int) -> np.ndarray:
        code = np.full(len(at), salt, np.uint64)
        for i in range(n):
            code = code * np.uint64(0x100000001B3) + byte[at + i]
        return (mix64(code) % np.uint64(RUN_ROWS)).astype(np.int64)


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), from -1 to 1; its slope is (1 - |result|) squared."""
    bottom = np.abs(x)
    bottom += 1
    return np.divide(x, bottom, out=bottom)


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows`` and the sum of ``values`` for each."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[first], np.add.reduceat(values[order], first, axis=0)


class Network:
    """Scores windows of words; ``p`` holds all parameters by name."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + RUN_SIZE
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"word": draw(0.1, WORD_ROWS, WORD_SIZE), "run": draw(0.1, RUN_ROWS, RUN_SIZE),
                  "enter": draw(size ** -0.5, size, 6 * HIDDEN), "start": np.zeros(6 * HIDDEN, np.float32),
                  "turn": draw(HIDDEN ** -0.5, 2, HIDDEN, 3 * HIDDEN), "look": draw(0.3, 2 * HIDDEN),
                  "out": draw(0.3, 2 * HIDDEN), "bias": np.full(1, -1, np.float32)}
        self.squares = {k: np.full_like(v, 1e-3) for k, v in self.p.items()}

    def inputs(self, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """The vector of each word, and what it adds to the gates; the last row stands for no word."""
        vectors = np.zeros((len(v.rows), WORD_SIZE + RUN_SIZE), np.float32)
        vectors[:, :WORD_SIZE] = self.p["word"][v.rows]
        if len(v.runs):
            vectors[v.has_runs, WORD_SIZE:] = np.add.reduceat(self.p["run"][v.runs], v.run_starts, axis=0)
        gates = np.empty((len(v.rows) + 1, 6 * HIDDEN), np.float32)
        gates[:-1] = vectors @ self.p["enter"] + self.p["start"]
        gates[-1] = 0
        gates[-1, :HIDDEN] = gates[-1, 3 * HIDDEN:4 * HIDDEN] = 1e9  # keeps the state as it is
        return vectors, gates

    def run(self, gates: np.ndarray, windows: np.ndarray, keep: bool = False):
        """The log-odds of each window, a row of word numbers; with ``keep``, also all states."""
        n, steps = windows.shape
        none, h = len(gates) - 1, HIDDEN
        sides = [np.ascontiguousarray(gates[:, :3 * h]), np.ascontiguousarray(gates[:, 3 * h:])]
        columns = np.ascontiguousarray(windows.T)
        state, x = np.zeros((2, n, h), np.float32), np.empty((2, n, 3 * h), np.float32)
        states, kept = np.empty((steps, 2, n, h), np.float32), []
        for t in range(steps):
            np.take(sides[0], columns[t], axis=0, out=x[0], mode="clip")
            np.take(sides[1], columns[steps - 1 - t], axis=0, out=x[1], mode="clip")
            turn = state @ self.p["turn"]
            gate = squash(x[..., :2 * h] + turn[..., :2 * h])
            gate *= 0.5
            gate += 0.5
            new = squash(x[..., 2 * h:] + gate[..., h:] * turn[..., 2 * h:])
            if keep:
                kept.append((state, gate, new, turn[..., 2 * h:]))
            state = new + gate[..., :h] * (state - new)
            states[t] = state
        forward, backward = states[:, 0], states[::-1, 1]
        look = forward @ self.p["look"][:h] + backward @ self.p["look"][h:]
        look[(windows == none).T] = -1e9
        weight = np.exp(look - look.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.concatenate([np.einsum("tn,tnh->nh", weight, s) for s in (forward, backward)], axis=1)
        odds = pooled @ self.p["out"] + self.p["bias"]
        return (odds, states, kept, weight, pooled) if keep else odds

    def learn(self, v: Vocabulary, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray,
              rate: float) -> float:
        """One step of gradient descent on weighted cross-entropy; returns the loss before it."""
        n, steps = windows.shape
        h, p = HIDDEN, self.p
        vectors, gates = self.inputs(v)
        odds, states, kept, weight, pooled = self.run(gates, windows, keep=True)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        error = (weights * (chance - labels) / n).astype(np.float32)
        grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        both = np.stack([states[:, 0], states[::-1, 1]])
        parts = np.stack([d_pooled[:, :h], d_pooled[:, h:]])
        d_weight = np.einsum("dtnh,dnh->tn", both, parts)
        d_look = weight * (d_weight - (weight * d_weight).sum(axis=0))
        grads["look"] = np.concatenate([np.einsum("tn,tnh->h", d_look, s) for s in both])
        d_both = weight[None, :, :, None] * parts[:, None] + d_look[None, :, :, None] * p["look"].reshape(2, 1, 1, h)
        d_states = np.stack([d_both[0], d_both[1][::-1]], axis=1)
        d_state, grads["turn"] = np.zeros((2, n, h), np.float32), np.zeros_like(p["turn"])
        d_gates = np.empty((steps, 2, n, 3 * h), np.float32)
        for t in range(steps - 1, -1, -1):
            before, gate, new, turned = kept[t]
            d_state = d_state + d_states[t]
            keep, reset = gate[..., :h], gate[..., h:]
            d_new = d_state * (1 - keep) * (1 - np.abs(new)) ** 2
            slope = 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
            d_keep = d_state * (before - new) * slope[..., :h]
            d_reset = d_new * turned * slope[..., h:]
            d_turn = np.concatenate([d_keep, d_reset, d_new * reset], axis=-1)
            d_gates[t] = np.concatenate([d_keep, d_reset, d_new], axis=-1)
            grads["turn"] += before.transpose(0, 2, 1) @ d_turn
            d_state = d_state * keep + d_turn @ p["turn"].transpose(0, 2, 1)
        by_place = np.concatenate([d_gates[:, 0], d_gates[::-1, 1]], axis=-1).reshape(steps * n, 6 * h)
        used, d_inputs = _summed(windows.T.reshape(-1), by_place)
        real = used < len(v.rows)
        used, d_inputs = used[real], d_inputs[real]
        grads["enter"], grads["start"] = vectors[used].T @ d_inputs, d_inputs.sum(axis=0)
        d_vectors = np.zeros_like(vectors)
        d_vectors[used] = d_inputs @ p["enter"].T
        for name, grad in grads.items():
            self._step(name, slice(None), grad, rate)
        self._step("word", *_summed(v.rows[used], d_vectors[used, :WORD_SIZE]), rate)
        if len(v.runs):
            self._step("run", *_summed(v.runs, np.repeat(d_vectors[v.has_runs, WORD_SIZE:], v.run_counts, axis=0)), rate)
        return float(np.mean(weights * (np.logaddexp(0, odds) - labels * odds)))

    def _step(self, name: str, rows, grad: np.ndarray, rate: float) -> None:
        """Each value moves by its gradient over the root of its recent mean square."""
        self.squares[name][rows] = 0.95 * self.squares[name][rows] + 0.05 * grad * grad
        self.p[name][rows] -= rate * grad / (np.sqrt(self.squares[name][rows]) + 1e-4)
