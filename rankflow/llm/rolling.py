"""Hashes of many substrings at once, by polynomial prefix sums over bytes.

With ``P[i]`` the sum of ``value(byte j) * BASE**j`` over ``j < i``, the bytes from
``s`` to ``e`` have the hash ``(P[e] - P[s]) * BASE**-s``, wherever they stand.
All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(BASE), of(pow(BASE, -1, 1 << 64))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for at least ``length`` values of i."""
    return _powers(1 << max(16, int(length).bit_length()))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the hashes over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class Substrings:
    """Hashes of substrings of one byte array."""

    def __init__(self, data: np.ndarray) -> None:
        rising, self._falling = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * rising[: len(data)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._falling[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each start."""
        count = max(0, len(self._sums) - length)
        return mixed((self._sums[length : length + count] - self._sums[:count]) * self._falling[:count])
