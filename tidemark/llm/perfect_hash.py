"""Minimal perfect hashing of digests, on whole arrays.

Every level hashes the digests that are still left into a bit array of twice
their number.  A digest alone on its bit is settled there; the others go on to the
next level.  The rank of a settled bit among all set bits is the digest's slot, so
n digests fill the slots 0 to n - 1 without a gap.
"""

from __future__ import annotations

import numpy as np


def positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit of each digest (four 64-bit words) on a level of ``size`` bits."""
    first, second = digests[:, level % 4], digests[:, (level + 1) % 4]
    mixed = (first ^ (second >> np.uint64(29))) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build(digests: np.ndarray) -> list[np.ndarray]:
    """The bit arrays, one for each level, that give distinct digests a slot each."""
    levels = []
    while len(digests):
        size = 2 * len(digests) + 1
        at = positions(digests, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        digests = digests[~alone[at]]
    return levels


def find(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """Slot of each digest; one that was never built in gets some slot or -1."""
    slots = np.full(len(digests), -1, np.int64)
    left, before = np.arange(len(digests)), 0
    for level, settled in enumerate(levels):
        at = positions(digests[left], level, len(settled))
        rank = np.cumsum(settled)
        here = settled[at]
        slots[left[here]] = before + rank[at[here]] - 1
        left, before = left[~here], before + int(rank[-1])
    return slots
