"""Elias-Fano codes: a sorted list of integers in about two bits each, plus the bits of the mean gap.

The low bits of every value are stored as they are. The high bits are counted in unary: value ``i`` sets bit
``high + i`` of a bit vector. To look a value up, ``select`` finds the i-th set bit of that vector, from a sample
of every 256th one on, so no table of full offsets exists in the file or in memory.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLED = 256
_HEAD = struct.Struct("<QqBQ")
_WORD = np.uint64(64)


class EliasFano:
    """``count`` non-decreasing 64-bit integers; index it with an array of positions to read values."""

    def __init__(self, count: int, base: int, low_bits: int, lows: np.ndarray, highs: np.ndarray, samples: np.ndarray) -> None:
        self.count, self.base, self.low_bits = count, base, low_bits
        self.lows, self.highs, self.samples = lows, highs, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing array of signed 64-bit integers."""
        values = np.asarray(values, dtype=np.int64)
        n, base = len(values), int(values[0]) if len(values) else 0
        above = values.view(np.uint64) - np.uint64(base % 2**64)
        low_bits = max(0, (int(above[-1]) // n).bit_length() - 1) if n else 0
        at = np.arange(n, dtype=np.uint64)
        lows = np.zeros(n * low_bits // 64 + 2, dtype=np.uint64)
        if low_bits:
            low = above & np.uint64((1 << low_bits) - 1)
            word, shift = np.divmod(at * np.uint64(low_bits), _WORD)
            np.bitwise_or.at(lows, word, low << shift)
            np.bitwise_or.at(lows, word + np.uint64(1), (low >> np.uint64(1)) >> (np.uint64(63) - shift))
        ones = (above >> np.uint64(low_bits)) + at
        highs = np.zeros(int(ones[-1]) // 64 + 1 if n else 0, dtype=np.uint64)
        word, shift = np.divmod(ones, _WORD)
        np.bitwise_or.at(highs, word, np.uint64(1) << shift)
        return cls(n, base, low_bits, lows, highs, ones[::SAMPLED].astype("<u4"))

    def to_bytes(self) -> bytes:
        """The code as bytes: a head, then low bits, high bits and samples."""
        head = _HEAD.pack(self.count, self.base, self.low_bits, len(self.highs))
        return head + self.lows.astype("<u8").tobytes() + self.highs.astype("<u8").tobytes() + self.samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        """Read a code from the start of ``data``."""
        count, base, low_bits, n_highs = _HEAD.unpack_from(data)
        n_lows = count * low_bits // 64 + 2
        words = np.frombuffer(data, "<u8", n_lows + n_highs, _HEAD.size)
        samples = np.frombuffer(data, "<u4", -(-count // SAMPLED), _HEAD.size + words.nbytes)
        return cls(count, base, low_bits, words[:n_lows], words[n_lows:], samples)

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Where in the high bits the set bits with these numbers lie."""
        start = self.samples[positions // SAMPLED].astype(np.int64)
        word, left = start // 64, (positions % SAMPLED).astype(np.int64)
        bits = self.highs[word] & (np.uint64(2**64 - 1) << (start % 64).astype(np.uint64))
        ones = np.bitwise_count(bits).astype(np.int64)
        far = np.flatnonzero(left >= ones)
        while len(far):
            left[far] -= ones[far]
            word[far] += 1
            bits[far] = self.highs[word[far]]
            ones[far] = np.bitwise_count(bits[far])
            far = far[left[far] >= ones[far]]
        place = np.zeros(len(word), dtype=np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            ones = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            upper = left >= ones
            left -= ones * upper
            place += width * upper
            bits = bits >> (width * upper).astype(np.uint64)
        return word * 64 + place

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        at = np.asarray(positions, dtype=np.int64)
        value = (self.select(at) - at).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            word, shift = np.divmod(at.astype(np.uint64) * np.uint64(self.low_bits), _WORD)
            low = (self.lows[word] >> shift) | ((self.lows[word + np.uint64(1)] << np.uint64(1)) << (np.uint64(63) - shift))
            value |= low & np.uint64((1 << self.low_bits) - 1)
        return (value + np.uint64(self.base % 2**64)).view(np.int64)
