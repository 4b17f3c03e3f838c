"""An FM-index over a sequence of numbers: finds phrases by backward search.

The Burrows-Wheeler transform is held in a wavelet matrix, whose ranks step
from a phrase's last symbol to its first. Places are found from a sample of the
suffix positions. All phrases are searched at once.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text have their place kept.
SAMPLE = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order, by doubling the sorted prefix."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step, size = 1, len(text)
    while True:
        key = rank * (size + 1)
        key[:size - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1 or step >= size:
            return order
        step = min(2 * step, size)


class FMIndex:
    """Index of ``text``, whose symbols are 1 or more and below ``symbols``."""

    def __init__(self, text: np.ndarray, symbols: int):
        text = np.r_[text, 0].astype(np.int64)  # the smallest symbol ends the text
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self.levels = []
        column = self.last
        for bit in range(int(symbols).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], int(len(ones) - ones.sum())))
            column = np.r_[column[ones == 0], column[ones == 1]]
        sampled = order % SAMPLE == 0
        self.sampled, self.sample_rank, self.sample = sampled, np.cumsum(sampled) - 1, order[sampled]

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - start

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence's phrase and place. ``phrases``: one a row, filled up with zeros at the end."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for at in range(phrases.shape[1] - 1, -1, -1):
            rows = np.flatnonzero((lengths > at) & (low < high))
            symbol = phrases[rows, at]
            low[rows] = self.before[symbol] + self._rank(symbol, low[rows])
            high[rows] = self.before[symbol] + self._rank(symbol, high[rows])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        place, steps = np.empty(len(row), np.int64), 0
        left = np.arange(len(row))
        while len(left):
            here = self.sampled[row]
            place[left[here]] = self.sample[self.sample_rank[row[here]]] + steps
            left, row = left[~here], row[~here]
            symbol = self.last[row]
            row = self.before[symbol] + self._rank(symbol, row)
            steps += 1
        return phrase, place
