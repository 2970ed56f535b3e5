"""Elias-Fano lists: ascending numbers in few bits each, searched in place in memory-mapped files."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def _select(words: np.ndarray, before: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Place of the k-th set bit, from 0. ``before`` counts the set bits before each word."""
    word = np.searchsorted(before, k, side="right") - 1
    left, bits, place = k - before[word], words[word], word * 64
    for width in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(bits & ((ONE << np.uint64(width)) - ONE)).astype(np.int64)
        above = left >= low
        left = left - low * above
        bits = np.where(above, bits >> np.uint64(width), bits)
        place = place + width * above
    return place


class Monotone:
    """Ascending numbers from ``base`` on, split into low bits, packed as they are, and high parts in unary.

    The arrays can be views of a memory-mapped file: a search reads only the parts it needs.
    """

    FIELDS = ("head", "low", "high", "ones", "zeros")

    def __init__(self, head: np.ndarray, low: np.ndarray, high: np.ndarray, ones: np.ndarray, zeros: np.ndarray):
        self.head, self.low, self.high, self.ones, self.zeros = head, low, high, ones, zeros
        self.size, self.width, self.base = int(head[0]), head[1], head[2]
        self.mask = (ONE << self.width) - ONE
        self.packed = np.ndarray(max(len(low) - 7, 0), "<u8", low, strides=(1,))

    @classmethod
    def of(cls, values: np.ndarray) -> Monotone:
        """Encode ascending 64-bit numbers."""
        values = values.astype(np.uint64)
        n, base = len(values), values[0] if len(values) else np.uint64(0)
        values = values - base
        span = int(values[-1]) + 1 if n else 1
        width = min(56, max(0, (span // max(n, 1)).bit_length() - 1))
        bits = np.empty((n, width), np.uint8)
        for i in range(width):
            bits[:, i] = values >> np.uint64(i) & ONE
        low = np.concatenate((np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)))
        high = (values >> np.uint64(width)).astype(np.int64)
        marks = np.zeros((n + (int(high[-1]) if n else 0) + 65) // 64 * 64, np.uint8)
        marks[high + np.arange(n)] = 1
        words = np.packbits(marks, bitorder="little").view("<u8")
        set_bits = np.bitwise_count(words).astype(np.int64)
        ones = np.concatenate(([0], np.cumsum(set_bits)[:-1]))
        return cls(np.array([n, width, base], np.uint64), low, words, ones, np.arange(len(words)) * 64 - ones)

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * int(self.width)
        return self.packed[bit >> 3] >> (bit & 7).astype(np.uint64) & self.mask

    def at(self, i: np.ndarray) -> np.ndarray:
        """The numbers at places ``i``."""
        high = (_select(self.high, self.ones, i) - i).astype(np.uint64)
        return (high << self.width | self._low(i)) + self.base

    def _start(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part."""
        return np.where(high == 0, 0, _select(~self.high, self.zeros, np.maximum(high - 1, 0)) - high + 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1: a search for its successor among the numbers with the same high part."""
        found = np.full(len(values), -1)
        if not self.size:
            return found
        last = self.at(np.array([self.size - 1]))[0]
        inside = np.flatnonzero((values >= self.base) & (values <= last))
        x = values[inside] - self.base
        high, low = (x >> self.width).astype(np.int64), x & self.mask
        begin, stop = self._start(high), np.minimum(self._start(high + 1), self.size)
        end = stop.copy()
        while (begin < end).any():
            middle = (begin + end) >> 1
            smaller = (begin < end) & (self._low(np.minimum(middle, self.size - 1)) < low)
            begin, end = np.where(smaller, middle + 1, begin), np.where(smaller, end, np.minimum(middle, end))
        hit = (begin < stop) & (self._low(np.minimum(begin, self.size - 1)) == low)
        found[inside[hit]] = begin[hit]
        return found
