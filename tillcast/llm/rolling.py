"""Hashes of many windows of one sequence at a time."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


class Rolling:
    """64-bit hashes of any stretches of a sequence, from running sums of its items' hashes.

    A stretch's hash is a polynomial in an odd factor modulo 2^64; the factor's inverse makes
    it independent of where the stretch stands.
    """

    _powers = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, items: np.ndarray):
        if len(self._powers[0]) <= len(items):
            Rolling._powers = tuple(self._rising(f, 2 * len(items) + 1024) for f in (_FACTOR, _INVERSE))
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * self._powers[0][:len(items)], out=self.sums[1:])

    @staticmethod
    def _rising(factor: int, n: int) -> np.ndarray:
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        return np.cumprod(powers)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the items from each start up to, not including, its end."""
        return mixed((self.sums[ends] - self.sums[starts]) * self._powers[1][starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of every stretch of one size, by start."""
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * self._powers[1][:n])


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with their bits stirred, so that each depends on all."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def packed(values: np.ndarray) -> bytes:
    """The bytes of numbers, first all lowest ones, so that the many zeros of small numbers lie together."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The numbers of one type that ``packed`` was given."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def dealt(hashes: np.ndarray, slots: int) -> tuple[np.ndarray, list[slice]]:
    """Which of ``slots`` equal ranges of 64-bit hashes some sorted ones fall into, and where each range lies."""
    bounds = np.array([(slot << 64) // slots for slot in range(slots)], np.uint64)
    slot, first = np.unique(np.searchsorted(bounds, hashes, side="right") - 1, return_index=True)
    return slot, [slice(a, b) for a, b in zip(first, np.append(first[1:], len(hashes)))]


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` items lie in any of the stretches."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.minimum(starts, n), 1)
    np.add.at(edges, np.minimum(ends, n), -1)
    return np.cumsum(edges[:n]) > 0
