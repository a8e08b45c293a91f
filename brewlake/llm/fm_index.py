"""An FM-index over integer symbols, in numpy, that answers many patterns at once.

The symbols' Burrows-Wheeler transform is held as a wavelet tree, one bit level per
bit of a symbol, with its levels stored in order of the bits read so far. Ranks on
it drive backward search, and suffix positions are kept for every few text
positions only.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; a suffix that ends sorts before its extensions."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] if width < n else 0
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        changed = np.ones(n, np.int64)
        changed[1:] = key[order[1:]] != key[order[:-1]]
        names = np.cumsum(changed)
        rank = np.empty(n, np.int64)
        rank[order] = names
        if n == 0 or names[-1] == n or width >= n:
            return order
        width *= 2


class WaveletTree:
    """Ranks of symbols in prefixes of a sequence; symbols are below ``2 ** bits``."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.bits, self.zeros, self.ones = bits, [], []
        for level in reversed(range(bits)):
            bit = (sequence >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            sequence = np.concatenate([sequence[bit == 0], sequence[bit == 1]])
        symbols = np.arange(1 << bits)
        self.first = self._down(symbols, np.zeros(1 << bits, np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the first ``at[i]`` entries end among those equal to ``symbols[i]``, below the last level."""
        for k in range(self.bits):
            ones = self.ones[k][at]
            at = np.where(symbols & (1 << (self.bits - 1 - k)), ones + self.zeros[k], at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbols[i]`` stands among the first ``at[i]`` entries."""
        return self._down(symbols, at) - self.first[symbols]

    def access(self, at: np.ndarray) -> np.ndarray:
        symbols = np.zeros(len(at), np.int64)
        for k in range(self.bits):
            one = self.ones[k][at + 1] - self.ones[k][at]
            symbols = symbols * 2 + one
            at = np.where(one == 1, self.zeros[k] + self.ones[k][at], at - self.ones[k][at])
        return symbols


class FMIndex:
    """Symbols of the text are 1 or more; 0 ends the text."""

    def __init__(self, text: np.ndarray, sample_every: int = 8):
        text = np.append(np.asarray(text, np.int64), 0)
        order = suffix_array(text)
        self.size = len(text)
        last = text[order - 1]
        self.tree = WaveletTree(last, max(1, int(text.max()).bit_length()))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % sample_every == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after one more symbol in front of each pattern; 0 matches nothing."""
        known = (symbols > 0) & (symbols < len(self.before) - 1)
        symbols = np.where(known, symbols, 0)
        first = self.before[symbols]
        low, high = first + self.tree.rank(symbols, low), first + self.tree.rank(symbols, high)
        return np.where(known, low, 0), np.where(known, high, 0)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of patterns, one a row of ``patterns``, right-aligned."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for back in range(1, patterns.shape[1] + 1 if len(patterns) else 1):
            on = np.flatnonzero((lengths >= back) & (low < high))
            if not len(on):
                break
            low[on], high[on] = self.extend(patterns[on, -back], low[on], high[on])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix ranks: walk back through the text to a sampled one."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            at = rows[open_]
            done = self.sampled[at]
            found[open_[done]] = self.samples[self.sample_rank[at[done]]] + steps[open_[done]]
            open_, at = open_[~done], at[~done]
            symbols = self.tree.access(at)
            rows[open_] = self.before[symbols] + self.tree.rank(symbols, at)
            steps[open_] += 1
        return found


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the given ranges, and the range each comes from."""
    counts = np.maximum(ends - starts, 0)
    owner = np.repeat(np.arange(len(starts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner], owner
