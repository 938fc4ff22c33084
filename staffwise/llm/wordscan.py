"""Words of whole text batches as NumPy arrays, without a Python object per word.

A batch of texts is one UTF-8 buffer.  Word edges are found from a table of
separator bytes, and every word gets a 64-bit hash from prefix sums over the
buffer, so cost per byte is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for bytes inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# ASCII white space, and every ASCII character but letters and digits.
SPACES = byte_table((0x20, 0x20), (0x09, 0x0D))
NON_WORD = byte_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of ``n`` texts: text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray  # UTF-8 bytes of all texts
    edge: np.ndarray  # text ``i`` is ``data[edge[i]:edge[i + 1]]``
    first: np.ndarray
    start: np.ndarray  # byte position of each word
    end: np.ndarray
    hash: np.ndarray  # uint64

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``limit`` bytes; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    begin, n = 0, len(sizes)
    while begin < n:
        done = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield begin, stop
        begin = stop


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    filled, factor = 1, base
    while filled < n:
        take = min(filled, n - filled)
        out[filled : filled + take] = out[:take] * np.uint64(factor)
        factor = factor * factor % 2**64
        filled += take
    return out


class Scanner:
    """Finds and hashes words; keeps its tables of powers between calls.

    ``kinds`` marks bytes as 1 or 2; a word also ends between a 1 and a 2.
    """

    def __init__(self, separators: np.ndarray, lower: bool = False, kinds: np.ndarray | None = None):
        self.separators = separators
        self.lower = lower
        self.kinds = kinds
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, texts: pa.Array) -> Words:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
        edge = offsets - offsets[0]
        if self.lower:
            data = _LOWER[data]
        size = len(data)
        if size == 0:
            none = np.zeros(0, np.int64)
            return Words(data, edge, np.zeros(n + 1, np.int64), none, none, np.zeros(0, np.uint64))
        inside = ~self.separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at = edge[:-1][edge[:-1] < size]
        begins[at] |= inside[at]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        last = edge[1:][edge[1:] > 0] - 1
        ends[last] |= inside[last]
        if self.kinds is not None:
            kind = self.kinds[data]
            turn = kind[1:] * kind[:-1] == 2
            begins[1:] |= turn
            ends[:-1] |= turn
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if len(self.up) <= size:
            self.up = _powers(_BASE, size + 1)
            self.down = _powers(pow(_BASE, -1, 2**64), size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:size], out=total[1:])
        hashes = mix((total[end] - total[start]) * self.down[start])
        return Words(data, edge, np.searchsorted(start, edge), start, end, hashes)


def windows(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, also across texts; length n - k + 1."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, k):
        out *= np.uint64(_STEP)
        out += hashes[i : i + n]
    return mix(out)


def spans(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices ``first[i] .. first[i] + length[i] - 1`` of all i, one after another."""
    total = int(length.sum())
    if total == 0:
        return np.zeros(0, np.int64)
    before = np.cumsum(length) - length
    return np.arange(total) + np.repeat(first - before, length)


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """True at positions inside any half-open span ``start[i]:end[i]``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, end, -1)
    return np.cumsum(steps[:-1]) > 0


