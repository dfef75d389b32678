"""A compact n-gram trie in memory-mapped files.

A node is numbered by its place in its level. The next level lists the pairs
(context node, word) as one rising sequence, context * words + word, kept in
Elias-Fano form: low parts as they are, high parts as one bit per entry.
Finding a word after a context is a successor search among the entries
of that context alone.
"""

from __future__ import annotations

import os
import uuid

import numpy as np

CODE_STEP = 4096.0
NO_MASS = 65535
PARTS = "low", "high", "zeros", "size"
LOW_BITS = 57  # the most that eight bytes hold from any bit of the first one on

_ZEROS = np.array([8 - bin(b).count("1") for b in range(256)], np.uint8)
_SELECT = np.array([[([i for i in range(8) if not b >> i & 1] + [0] * 8)[k] for k in range(8)] for b in range(256)], np.uint8)


def quantise(shares: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes of their logarithm; 0 has a code of its own."""
    with np.errstate(divide="ignore"):
        codes = np.rint(-np.log10(np.maximum(shares, 0)) * CODE_STEP)
    return np.minimum(codes, NO_MASS).astype("<u2")


PROBABILITIES = np.append(10 ** (-np.arange(NO_MASS) / CODE_STEP), 0.0)


def save(path: str, values: np.ndarray) -> None:
    """Write an array so that readers see all of it or nothing; a repeated task writes the same again."""
    own = f"{path}.{uuid.uuid4().hex}.part"
    with open(own, "wb") as file:
        np.save(file, values)
    os.replace(own, path)


def _low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` of each value, one after another, and eight bytes to read beyond the end."""
    blocks = [
        np.packbits(np.unpackbits(block.astype("<u8")[:, None].view(np.uint8), axis=1, count=bits, bitorder="little"), bitorder="little")
        for block in np.split(values, range(65536, len(values), 65536))
    ]
    return np.concatenate([*blocks, np.zeros(8, np.uint8)])


class RisingSequence:
    """A strictly rising sequence of whole numbers in Elias-Fano form.

    The low parts lie bit by bit, without gaps; ``zeros`` counts the zeros of
    the high bits before each group of 64.
    """

    def __init__(self, path: str):
        low, self.high, self.zeros, (self.size, bits) = (np.load(f"{path}.{part}.npy", mmap_mode="r") for part in PARTS)
        self.bits = np.uint64(bits)
        self.mask = (np.uint64(1) << self.bits) - np.uint64(1)
        # The eight bytes from any place on, as one number.
        self.windows = np.ndarray(len(low) - 7, "<u8", low, strides=(1,))

    @staticmethod
    def write(path: str, values: np.ndarray) -> None:
        """Write ``values`` (rising, unsigned 64-bit) with as many low bits as leave about one high bit an entry."""
        top = int(values[-1]) if len(values) else 0
        bits = min((top // max(len(values), 1)).bit_length(), LOW_BITS)
        high = (values >> np.uint64(bits)).astype(np.int64)
        marks = np.zeros(-(-(len(values) + (top >> bits) + 2) // 64) * 64, np.uint8)
        marks[high + np.arange(len(values))] = 1
        zeros = np.cumsum(64 - marks.reshape(-1, 64).sum(axis=1, dtype=np.int64))
        parts = _low_bits(values, bits), np.packbits(marks, bitorder="little"), np.append(0, zeros[:-1]), np.array([len(values), bits])
        for part, content in zip(PARTS, parts):
            save(f"{path}.{part}.npy", content)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * int(self.bits)
        return self.windows[bit >> 3] >> (bit & 7).astype(np.uint64) & self.mask

    def _ones_before_zero(self, k: np.ndarray) -> np.ndarray:
        """How many entries come before the ``k``-th zero of the high bits, from 0."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        left, at = k - self.zeros[word], 8 * word
        for _ in range(7):
            inside = _ZEROS[self.high[at]]
            beyond = left >= inside
            left, at = np.where(beyond, left - inside, left), at + beyond
            if not beyond.any():
                break
        return 8 * at + _SELECT[self.high[at], left] - k

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not self.size or not len(values):
            return np.full(len(values), -1, np.int64)
        high, low = (values >> self.bits).astype(np.int64), values & self.mask
        known = high <= len(self.high) * 8 - self.size - 2
        high = np.where(known, high, 0)
        start = np.where(high > 0, self._ones_before_zero(np.maximum(high - 1, 0)), 0)
        end = self._ones_before_zero(high)
        first, stop = start, end.copy()
        while True:
            open_ = np.flatnonzero(first < stop)
            if not len(open_):
                break
            middle = (first[open_] + stop[open_]) // 2
            below = self._low(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            stop[open_[~below]] = middle[~below]
        at = np.minimum(first, self.size - 1)
        return np.where(known & (first < end) & (self._low(at) == low), at, -1)
