"""An FM-index over a sequence of small integers, answering many searches at once with numpy."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the sequence, the index keeps where a suffix begins.
SAMPLED = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the length that ranks compare."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, reach = len(text), 1
    while True:
        behind = np.zeros(n, np.int64)
        behind[: n - reach] = rank[reach:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if new[order[-1]] == n - 1:
            return order
        rank, reach = new, min(2 * reach, n)


class WaveletTree:
    """How often a symbol occurs before a position, one level of bits at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self._levels.append((bit, np.concatenate(([0], np.cumsum(ones))), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        first = np.zeros_like(before)
        for bit, ones, zeros in self._levels:
            right = (symbol >> bit & 1).astype(bool)
            before = np.where(right, zeros + ones[before], before - ones[before])
            first = np.where(right, zeros + ones[first], first - ones[first])
        return before - first


class FmIndex:
    """Index of a sequence of symbols from 1 on."""

    def __init__(self, text: np.ndarray, symbols: int):
        text = np.append(text, 0)
        order = suffix_order(text)
        self._last = text[order - 1]
        self._tree = WaveletTree(self._last, int(symbols).bit_length())
        self._smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols + 1))))
        self._sample = np.where(order % SAMPLED == 0, order, -1)

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self._smaller[symbol] + self._tree.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find phrases, one a row and padded with 0 in front: (phrase, position) of every occurrence."""
        lo = np.zeros(len(phrases), np.int64)
        hi = np.full(len(phrases), len(self._last), np.int64)
        alive = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            now = alive[(symbol[alive] > 0)]
            lo[now], hi[now] = self._step(symbol[now], lo[now]), self._step(symbol[now], hi[now])
            alive = alive[lo[alive] < hi[alive]]
        found = np.maximum(hi - lo, 0)
        phrase = np.repeat(np.arange(len(phrases)), found)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(found) - found, found) + lo[phrase]
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Walk back from each row until one whose position is kept."""
        at, steps = self._sample[row], 0
        out = at.copy()
        open_ = np.flatnonzero(at < 0)
        row = row[open_]
        while len(open_):
            steps += 1
            row = self._step(self._last[row], row)
            at = self._sample[row]
            out[open_[at >= 0]] = at[at >= 0] + steps
            open_, row = open_[at < 0], row[at < 0]
        return out
