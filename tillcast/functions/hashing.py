"""Deterministic per-row random numbers that do not depend on partitioning."""

from __future__ import annotations

import numpy as np

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser, vectorised over uint64."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x = x * _M1
        x = x ^ (x >> np.uint64(27))
        x = x * _M2
        x = x ^ (x >> np.uint64(31))
    return x


def uniform(ids: np.ndarray, *salt: int) -> np.ndarray:
    """A uniform number in (0, 1) per id, fixed by the id and the salt values."""
    with np.errstate(over="ignore"):
        h = np.asarray(ids).astype(np.int64).view(np.uint64).copy()
        for s in salt:
            h = _mix(h ^ (np.uint64(s & 0xFFFFFFFFFFFFFFFF) * _GOLDEN + _GOLDEN))
        h = _mix(h + _GOLDEN)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
