"""Texts of an Arrow batch as flat numpy arrays: bytes, words, and hashes of both.

Everything here is vectorised over a block of documents, so the cost per byte is a
few nanoseconds. A block holds whole documents and a few megabytes, which bounds the
memory of a task whatever the size of its partition; one longer document makes a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Small enough that a block's arrays stay in the processor's cache and are reused.
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
#: One random odd 64-bit number per byte value, and the bases of the rolling hashes.
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BYTE_BASE = int(_rng.integers(1, 1 << 62)) * 2 + 1
WORD_BASE = int(_rng.integers(1, 1 << 62)) * 2 + 1

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: ASCII letters and digits and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Block:
    """Documents ``first .. first + len(starts) - 1`` of a batch; document k is ``data[starts[k]:ends[k]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def parts(self, size: int = BLOCK_BYTES) -> Iterator[Block]:
        """The same documents in blocks of about ``size`` bytes."""
        at = 0
        while at < len(self):
            end = max(at + 1, int(np.searchsorted(self.bounds, self.bounds[at] + size, "right")) - 1)
            yield Block(self.first + at, self.data[self.bounds[at] : self.bounds[end]], self.bounds[at : end + 1] - self.bounds[at])
            at = end


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks of whole documents; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    yield from Block(0, data[offsets[0] : offsets[-1]], offsets - offsets[0]).parts(block_bytes)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and its inverse modulo 2 ** 64, for i below ``size``."""
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(base, 1 << max(16, int(size).bit_length()))
    return up[:size], down[:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of a hash over all its bits (in place)."""
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit hash of ``values[starts[i]:ends[i]]`` for each i, the same wherever the span stands."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


@lru_cache(maxsize=2)
def _place_codes(size: int) -> np.ndarray:
    codes = np.arange(1, size + 1, dtype=np.uint64)
    codes *= np.uint64(BYTE_BASE)
    return mixed(codes) | np.uint64(1)


def word_hashes(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word from the codes of all words' bytes, laid end to end.

    Each byte's code is multiplied by one for its place in the word. Powers of a base would
    not do: whatever the base, they give some different words of a thousand letters one hash.
    """
    if not len(sizes):
        return np.zeros(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(first, sizes)
    table = _place_codes(1 << max(10, int(sizes.max()).bit_length()))
    return mixed(np.add.reduceat(codes * table[place], first))


@dataclass
class Words:
    """Words of a block: byte spans, hashes, and the range ``bounds[k]:bounds[k+1]`` of each document."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def words_of(block: Block, alphabet: np.ndarray = NOT_SPACE, lower: bool = True, kinds: np.ndarray | None = None) -> Words:
    """Maximal runs of the alphabet's bytes; a run never crosses from one document into the next.

    ``kinds`` gives each byte a kind; runs are also cut between a byte of kind 1 and one of kind 2.
    """
    n, inside = len(block.data), alphabet[block.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if kinds is not None:
        kind = kinds[block.data]
        apart = kind[1:] * kind[:-1] == 2
        first[1:] |= apart
        last[:-1] |= apart
    cuts = block.bounds[:-1][(block.bounds[:-1] < n) & (block.bounds[:-1] > 0)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
    return Words(starts, ends, word_hashes(codes[block.data[inside]], ends - starts), np.searchsorted(starts, block.bounds))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of ``length`` consecutive hashes from each position that has as many after it."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(WORD_BASE, len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mixed((total[length:] - total[:-length]) * down[:n])


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Marks the positions from which ``length`` words lie in one document."""
    n = int(bounds[-1])
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n)
    return (left >= length)[: max(0, n - length + 1)]


def covered(size: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Marks each of ``size`` positions that lies in one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + lengths, 1)
    return np.cumsum(change[:-1]) > 0


def list_array(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose row k is ``values[bounds[k]:bounds[k+1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))
