"""A hash table over 64-bit keys that looks up whole numpy arrays at once."""

from __future__ import annotations

import numpy as np


class Lookup:
    """Maps each of ``keys`` (distinct) to its place in ``keys``.

    The table holds places only and compares with ``keys`` itself, so that it adds 8 to 16 bytes a key.
    """

    def __init__(self, keys: np.ndarray):
        bits = max(4, (2 * len(keys) - 1).bit_length()) if len(keys) else 4
        self.keys = keys
        self.mask, self.shift = np.uint64((1 << bits) - 1), np.uint64(64 - bits)
        self.places = np.full(int(self.mask) + 1, -1, dtype=np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.places[slot] < 0
            self.places[slot[free]] = left[free]
            more = self.places[slot] != left
            left, slot = left[more], (slot[more] + np.uint64(1)) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key, or -1."""
        slot = self._slots(keys)
        out = self.places[slot]
        if not len(self.keys):
            return out
        left = np.flatnonzero((out >= 0) & (self.keys[out] != keys))
        slot = slot[left]
        while len(left):
            slot = (slot + np.uint64(1)) & self.mask
            out[left] = self.places[slot]
            more = (out[left] >= 0) & (self.keys[out[left]] != keys[left])
            left, slot = left[more], slot[more]
        return out
