"""Vectorised 64-bit hashes of substrings, for the NumPy side of text jobs.

A text's bytes become terms of a polynomial in an odd base modulo 2**64.  With
prefix sums, the hash of any substring costs two array reads, wherever it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: One random odd term per byte value, so that zero bytes count too.
TERMS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a one-to-one mapping)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for exponents below ``n``."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        with np.errstate(over="ignore"):
            for name, factor in (("_powers", BASE), ("_inverses", INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverses


class SubstringHashes:
    """Hashes of substrings of one byte buffer."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._unshift = _powers_up_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(TERMS[data] * powers[:len(data)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair, alike wherever the bytes lie."""
        return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hash of every substring of that length, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._unshift[:n])


def by_size(texts: list[bytes], most: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Slices of consecutive texts of about ``most`` bytes, a longer text alone."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > most:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)
