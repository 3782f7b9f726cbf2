"""Ascending integers in near-minimal space, with direct access to the i-th one."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")
#: Every so many values, the place of the value's bit is noted.
_STRIDE = 256


class EliasFano:
    """Elias-Fano code of ascending non-negative integers, about 2 + log2(largest / count) bits each.

    The low bits of each value lie side by side.  The high bits are counted in unary: the
    i-th set bit of the upper part stands at (high part of value i) + i.
    """

    def __init__(self, count: int, low_bits: int, lower: np.ndarray, upper: np.ndarray) -> None:
        self.count, self.low_bits, self._lower, self._upper = count, low_bits, lower, upper
        per_byte = np.cumsum(np.bitwise_count(upper), dtype=np.int64)
        self._noted = np.searchsorted(per_byte, np.arange(0, count, _STRIDE) + 1)
        self._before = np.append(0, per_byte)[self._noted]

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        upper = np.zeros((largest >> low_bits) + count + 1, dtype=np.uint8)
        upper[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(upper, bitorder="little"))

    def __getitem__(self, i: int) -> int:
        """The i-th value: a short walk from the nearest noted place, then its low bits."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, seen = int(self._noted[i // _STRIDE]), int(self._before[i // _STRIDE])
        while seen + (n := int(self._upper[at]).bit_count()) <= i:
            seen, at = seen + n, at + 1
        bits = int(self._upper[at])
        for _ in range(i - seen):
            bits &= bits - 1
        high = at * 8 + (bits & -bits).bit_length() - 1 - i
        first = i * self.low_bits
        span = int.from_bytes(self._lower[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | span >> first % 8 & (1 << self.low_bits) - 1

    def values(self) -> np.ndarray:
        """All values."""
        high = np.flatnonzero(np.unpackbits(self._upper, bitorder="little"))[:self.count] - np.arange(self.count)
        low = np.unpackbits(self._lower, count=self.count * self.low_bits, bitorder="little")
        weights = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return (high << self.low_bits) + low.reshape(self.count, self.low_bits) @ weights

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, len(self._upper), self.low_bits) + self._upper.tobytes() + self._lower.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, size, low_bits = _HEAD.unpack_from(data)
        body = np.frombuffer(data, dtype=np.uint8, offset=_HEAD.size)
        return cls(count, low_bits, body[size:], body[:size])
