"""An FM-index over a sequence of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n, reach = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:max(0, n - reach)] = rank[reach:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], (np.diff(key[order]) != 0).cumsum()])
        rank[order] = steps
        if steps[-1] == n - 1:
            return order
        reach *= 2


class FMIndex:
    """Wavelet ranks over the Burrows-Wheeler transform, and sampled positions.

    ``largest`` is the largest symbol that texts and phrases may hold.
    """

    def __init__(self, text: np.ndarray, largest: int):
        # Symbol 0 is kept for the end of the text, which orders its rotations.
        text = np.append(text + 1, 0)
        order = suffix_order(text)
        self.last = text[order - 1]
        self.bits = max(1, (largest + 1).bit_length())
        self.smaller = np.concatenate([[0], np.bincount(text, minlength=1 << self.bits).cumsum()])
        self.ones, self.zeros, values = [], [], self.last
        for level in reversed(range(self.bits)):
            bit = values >> level & 1
            self.ones.append(np.concatenate([[0], bit.cumsum()]))
            self.zeros.append(len(bit) - int(bit.sum()))
            values = np.concatenate([values[bit == 0], values[bit == 1]])
        self.sampled = order % SAMPLE == 0
        self.before = np.concatenate([[0], self.sampled.cumsum()])
        self.positions = order[self.sampled]

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before position ``at``."""
        start = np.zeros_like(at)
        for level, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros, strict=True):
            high = (symbols >> level & 1).astype(bool)
            at = np.where(high, zeros + ones[at], at - ones[at])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of all occurrences; phrases are rows padded at their end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            live = live[high[live] > low[live]]
            now = live[lengths[live] > column]
            symbols = phrases[now, column] + 1
            low[now] = self.smaller[symbols] + self.rank(symbols, low[now])
            high[now] = self.smaller[symbols] + self.rank(symbols, high[now])
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), counts)
        rows = np.arange(counts.sum()) + np.repeat(low - counts.cumsum() + counts, counts)
        return phrase, self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: step back until a sampled position is met."""
        rows, out, steps = rows.copy(), np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            here = self.sampled[rows[left]]
            done = left[here]
            out[done] = self.positions[self.before[rows[done]]] + steps
            left = left[~here]
            symbols = self.last[rows[left]]
            rows[left] = self.smaller[symbols] + self.rank(symbols, rows[left])
            steps += 1
        return out
