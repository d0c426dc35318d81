"""Majority bits of groups of 64-bit hashes (the core of SimHash), vectorised with numpy."""

from __future__ import annotations

import numpy as np

_LOW_BITS = np.uint64(0x0101010101010101)
_LANE = 255  # additions that a counter of one byte holds


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One 64-bit word per group: a bit is 1 if more than half of the group's hashes have it.

    ``hashes`` holds the groups one after another, ``lengths`` their sizes
    (0 gives the word 0). Eight bits at a time are counted in the eight bytes
    of a 64-bit sum, over runs of at most 255 hashes.
    """
    lengths = np.asarray(lengths, dtype=np.int64)
    out = np.zeros(len(lengths), dtype=np.uint64)
    full = lengths > 0
    if not full.any():
        return out
    size = lengths[full]
    runs = -(-size // _LANE)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(size) - size, runs) + within * _LANE
    ones = np.empty((len(size), 8, 8), dtype=bool)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LOW_BITS, starts)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        ones[:, :, k] = 2 * counts > size[:, None]
    out[full] = np.packbits(ones, axis=2, bitorder="little").reshape(-1, 8).copy().view("<u8").ravel()
    return out
