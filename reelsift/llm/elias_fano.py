"""Elias-Fano lists: ascending integers in about two bits each more than their spread needs.

Of n values up to u, the low log2(u / n) bits of each are stored as they are;
the rest is one bit string with a 1 for every value, at the value's high part plus its
place. ``select`` finds the 1 of a given place, and so the value, through a
directory of one 32-bit count for every 512 bits; no table of the values exists.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB7x")
_BLOCK = 64  # bytes of the high bits that one directory entry covers
_AT_ONCE = 1 << 16  # values packed or selected at a time, which bounds the working memory


class EliasFano:
    """Ascending unsigned 62-bit integers, repeats allowed."""

    def __init__(self, n: int, top: int, low_width: int, low: np.ndarray, high: np.ndarray):
        self.n, self.top, self.low_width, self.low, self.high = n, top, low_width, low, high
        ones = np.bitwise_count(high).reshape(-1, _BLOCK).sum(axis=1, dtype=np.uint32)
        self._before = np.cumsum(ones, dtype=np.uint32) - ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        if n and (int(values[0]) < 0 or (np.diff(values) < 0).any()):
            raise ValueError("values must be ascending and not negative")
        width = min(56, max(0, (top // n).bit_length() - 1)) if n else 0  # 56: with a shift of 7 bits it fits in 8 bytes
        low = np.zeros((n * width + 7) // 8 + 8, np.uint8)
        high = np.zeros(cls._high_bytes(n, top, width), np.uint8)
        step = _AT_ONCE  # a multiple of 8, so every part of the low bits starts at a whole byte
        for first in range(0, n, step):
            part = values[first:first + step]
            if width:
                bits = ((part[:, None] >> np.arange(width)) & 1).astype(np.uint8)
                packed = np.packbits(bits.ravel(), bitorder="little")
                low[first * width // 8:][:len(packed)] = packed
            at = (part >> width) + np.arange(first, first + len(part))
            np.bitwise_or.at(high, at >> 3, (1 << (at & 7)).astype(np.uint8))
        return cls(n, top, width, low, high)

    @staticmethod
    def _high_bytes(n: int, top: int, width: int) -> int:
        return -(-((top >> width) + n + 1) // (8 * _BLOCK)) * _BLOCK

    def select(self, places: np.ndarray) -> np.ndarray:
        """The values at the given places, counted from 0."""
        places = np.asarray(places, np.int64)
        if len(places) > _AT_ONCE:
            return np.concatenate([self.select(places[i:i + _AT_ONCE]) for i in range(0, len(places), _AT_ONCE)])
        if len(places) and not (0 <= places.min() and places.max() < self.n):
            raise IndexError("place outside the list")
        block = np.searchsorted(self._before, places, side="right") - 1
        wanted = places - self._before[block]
        # The byte of the block that holds the wanted 1, then the bit in that byte.
        data = self.high.reshape(-1, _BLOCK)[block]
        ones = np.cumsum(np.bitwise_count(data), axis=1, dtype=np.int64)
        byte = (ones <= wanted[:, None]).sum(axis=1)
        row = np.arange(len(places))
        wanted = wanted - (ones[row, np.minimum(byte, _BLOCK - 1)] - np.bitwise_count(data[row, byte]))
        bits = np.cumsum(np.unpackbits(data[row, byte][:, None], axis=1, bitorder="little"), axis=1)
        bit = (bits <= wanted[:, None]).sum(axis=1)
        high = (block * _BLOCK + byte) * 8 + bit - places
        if not self.low_width:
            return high
        first = places * self.low_width
        words = self.low[(first >> 3)[:, None] + np.arange(8)].view("<u8")[:, 0]
        return (high << self.low_width) | ((words >> (first & 7).astype(np.uint64)) & np.uint64((1 << self.low_width) - 1)).astype(np.int64)

    def to_bytes(self) -> bytes:
        """Number of values and largest value (8 bytes each), bits stored low, low bits, high bits."""
        return _HEAD.pack(self.n, self.top, self.low_width) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The list at the start of ``data``, and the number of bytes that it takes."""
        n, top, width = _HEAD.unpack_from(data)
        low, high = (n * width + 7) // 8 + 8, cls._high_bytes(n, top, width)
        end = _HEAD.size + low
        return cls(n, top, width, np.frombuffer(data, np.uint8, low, _HEAD.size), np.frombuffer(data, np.uint8, high, end)), end + high
