"""Prediction by partial matching over bytes: how likely a text is, given a corpus.

The model is a trie of byte contexts. A byte is predicted from the longest context that the trie
holds; if it never followed there, the model pays for an escape and tries the next shorter context,
leaving out the bytes that the longer one had offered (method C with exclusion).
"""

from __future__ import annotations

import numpy as np

from learnmart.llm.lookup import Lookup
from learnmart.llm.text import Block

ORDER = 5
EDGE = 0xFF  # never part of UTF-8: stands before a text and marks its end


def byte_grams(block: Block, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text and for its end, that byte behind ``order`` earlier ones.

    Returns the packed bytes and, per text, where its part of them begins (one more than texts).
    """
    sizes = np.diff(block.bounds)
    data = np.full(len(block.data) + order * (block.rows + 1), EDGE, dtype=np.uint64)
    shift = np.repeat(np.arange(1, block.rows + 1) * order, sizes)
    data[np.arange(len(block.data)) + shift] = block.data
    grams = data[:len(data) - order].copy()
    for k in range(1, order + 1):
        grams = (grams << np.uint64(8)) | data[k:len(data) - order + k]
    bounds = block.bounds + np.arange(block.rows + 1) * order
    inside = np.ones(len(grams), dtype=bool)
    for k in range(1, order):  # between texts only the first edge byte counts
        inside[bounds[1:] - order + k] = False
    return grams[inside], block.bounds + np.arange(block.rows + 1)


class ContextTrie:
    """Byte counts behind contexts of 0 to ``order`` bytes.

    ``levels[k]`` holds the packed (k + 1)-byte sequences, sorted, and their counts. Each sequence
    that a level holds must have its suffix in the level below.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        self.order = len(levels) - 1
        self.grams = [g for g, _ in levels]
        self.counts = [c.astype(np.float64) for _, c in levels]
        self.contexts, self.total, self.kinds, self.taken = [], [], [], []
        for k, (grams, counts) in enumerate(zip(self.grams, self.counts, strict=True)):
            context = grams >> np.uint64(8)
            first = np.flatnonzero(np.concatenate([[len(context) > 0], context[1:] != context[:-1]]))
            sums = lambda x, first=first: np.add.reduceat(x, first) if len(first) else np.zeros(0)
            self.contexts.append(context[first])
            self.total.append(sums(counts))
            self.kinds.append(sums(np.ones(len(grams))))
            below = np.zeros(len(grams))
            if k:
                below = self.counts[k - 1][np.searchsorted(self.grams[k - 1], grams & self._mask(k))]
            self.taken.append(sums(below))  # what the next shorter context loses by exclusion
        top = np.searchsorted(self.contexts[-1], self.grams[-1] >> np.uint64(8))
        self.known = np.log10(self.counts[-1] / (self.total[-1] + self.kinds[-1])[top])
        self.lookup = Lookup(self.grams[-1])

    @staticmethod
    def _mask(size: int) -> np.uint64:
        return np.uint64((1 << (8 * size)) - 1)

    @staticmethod
    def _place(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        if not len(table):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return np.where(table[at] == keys, at, -1)

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each sequence's last byte behind its other bytes."""
        place = self.lookup.find(grams)
        out = self.known[place] if len(self.known) else np.zeros(len(grams))
        missed = np.flatnonzero(place < 0)
        out[missed] = self._search(grams[missed])
        return out

    def _search(self, grams: np.ndarray) -> np.ndarray:
        """The same without the shortcut for bytes found behind the longest context."""
        out = np.zeros(len(grams))
        open_rows = np.arange(len(grams))
        lost, gone = np.zeros(len(grams)), np.zeros(len(grams))  # counts and kinds left out so far
        for k in range(self.order, -1, -1):
            own = grams[open_rows] & self._mask(k + 1)
            context = self._place(self.contexts[k], own >> np.uint64(8))
            symbol = self._place(self.grams[k], own)
            there = context >= 0
            total = np.where(there, self.total[k][context] - lost, 0) if len(self.total[k]) else lost * 0
            kinds = np.where(there, self.kinds[k][context] - gone, 0) if len(self.total[k]) else gone * 0
            found, escapes = symbol >= 0, (symbol < 0) & (kinds > 0)
            out[open_rows[found]] += np.log10(self.counts[k][symbol[found]] / (total + kinds)[found])
            out[open_rows[escapes]] += np.log10(kinds[escapes] / (total + kinds)[escapes])
            if len(self.total[k]):
                lost = np.where(there, self.taken[k][context], lost)
                gone = np.where(there, self.kinds[k][context], gone)
            open_rows, lost, gone = open_rows[~found], lost[~found], gone[~found]
        out[open_rows] -= np.log10(256 - gone)
        return out
