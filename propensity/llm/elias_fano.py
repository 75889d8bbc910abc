"""Elias-Fano encoding of a non-decreasing sequence of unsigned 64-bit integers.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are
stored verbatim. Its high bits plus its index give the position of a set bit in a bit vector, so
a select query (finding the i-th set bit) recovers them.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

WORDS_PER_BLOCK = 8
# Header fields: value count, low-bit width, number of low words, number of high blocks.
HEADER = struct.Struct("<IIII")


@dataclass(frozen=True)
class EliasFano:
    """``ones_before`` holds a 32-bit count of the set bits before each 512-bit block of ``high``."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.ascontiguousarray(values, "<u8")
        if np.any(values[1:] < values[:-1]):
            raise ValueError("The values must not fall")
        count = len(values)
        width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0

        positions = (values >> width).astype(np.int64) + np.arange(count)
        unary = np.zeros(positions.max(initial=0) + 1, np.uint8)
        unary[positions] = 1
        high = _pack_bits(unary).reshape(-1, WORDS_PER_BLOCK)
        popcounts = np.bitwise_count(high).sum(axis=1)
        ones_before = (np.cumsum(popcounts) - popcounts).astype("<u4")
        return cls(
            count,
            width,
            _pack_bits(_bits(values)[:, :width].ravel()),
            high,
            ones_before,
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        count, width, num_words, num_blocks = HEADER.unpack(stream.read(HEADER.size))
        low = np.frombuffer(stream.read(8 * num_words), "<u8")
        high = np.frombuffer(stream.read(8 * WORDS_PER_BLOCK * num_blocks), "<u8")
        ones_before = np.frombuffer(stream.read(4 * num_blocks), "<u4")
        return cls(
            count, width, low, high.reshape(num_blocks, WORDS_PER_BLOCK), ones_before
        )

    def to_bytes(self) -> bytes:
        header = HEADER.pack(self.count, self.low_width, len(self.low), len(self.high))
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"The sequence has {self.count} values")
        high = (self._select(indices) - indices).astype(np.uint64)
        return (high << self.low_width) | self._low_bits(indices)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit of each rank, searching by block, word, then bit."""
        block = np.searchsorted(self.ones_before, ranks, "right") - 1
        remaining = ranks - self.ones_before[block]
        popcounts = np.bitwise_count(self.high[block]).astype(np.int64)
        is_skipped = np.cumsum(popcounts, axis=1) <= remaining[:, None]
        word = is_skipped.sum(axis=1)
        remaining -= (popcounts * is_skipped).sum(axis=1)
        bit_ranks = np.cumsum(_bits(self.high[block, word]), axis=1, dtype=np.uint8)
        return 64 * (WORDS_PER_BLOCK * block + word) + (
            bit_ranks <= remaining[:, None]
        ).sum(axis=1)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(indices.astype(np.uint64) * self.low_width, 64)
        combined = (self.low[word] >> shift) | (self.low[word + 1] << 1 << (63 - shift))
        return combined & ((1 << self.low_width) - 1)


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into whole blocks of words, with an extra word so two-word reads stay in bounds."""
    padding = 65 + -(len(bits) + 65) % (64 * WORDS_PER_BLOCK)
    return np.packbits(np.pad(bits, (0, padding)), bitorder="little").view("<u8")
