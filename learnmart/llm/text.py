"""Words, lines and word windows of whole texts as numpy arrays.

Texts reach Python as Arrow batches. Their UTF-8 bytes are handled in blocks of a megabyte or
a few, so memory does not depend on how many rows a batch holds. A word is a run of bytes other than
space and U+0009..U+000D; hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # the arrays about a block take some 50 times as much
WIDE_BLOCK_BYTES = 4 << 20  # where each block's features are packed and sent: fewer and better compressed parts

SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = 0x9E3779B97F4A7C15 | 5
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[SPACES] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUES_LOWER = _BYTE_VALUES[_LOWER]


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown when a text needs more."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))


_powers = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]``; equal content gives equal hashes."""
    _powers.reach(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers.up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers.down[starts] + (ends - starts).astype(np.uint64))


class Block:
    """The texts of some consecutive rows.

    ``first`` is the first row's place in its batch, ``bounds`` the byte offsets of the texts in
    ``data``. A NULL text counts as empty.
    """

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.rows = len(bounds) - 1

    def words(self, lower: bool = False, gaps: np.ndarray = _IS_SPACE) -> Words:
        return Words(self, lower, gaps)

    def count_bytes(self, wanted: np.ndarray) -> np.ndarray:
        """Per text, the bytes that the 256-entry table ``wanted`` marks."""
        return np.diff(np.searchsorted(np.flatnonzero(wanted[self.data]), self.bounds))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the newline-separated lines, and the first line of each text."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], breaks]), kind="stable")
        per_text = np.diff(np.searchsorted(breaks, self.bounds)) + 1
        return starts, ends, np.concatenate([[0], np.cumsum(per_text)])

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], starts, ends)


class Words:
    """The words of a block: byte spans, hashes and, per text, the range of its words.

    The 256-entry table ``gaps`` marks the bytes between words.
    """

    def __init__(self, block: Block, lower: bool, gaps: np.ndarray = _IS_SPACE):
        inside = np.zeros(len(block.data) + 2, dtype=bool)
        inside[1:-1] = ~gaps[block.data]
        edge = np.zeros(len(block.data) + 1, dtype=bool)
        edge[block.bounds] = True
        self.starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        self.ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        self.bounds = np.searchsorted(self.starts, block.bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = span_hashes((_BYTE_VALUES_LOWER if lower else _BYTE_VALUES)[block.data],
                                  self.starts, self.ends)
        self.rows = block.rows

    def text_of(self) -> np.ndarray:
        """The row, within the block, of every word."""
        return np.repeat(np.arange(self.rows), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``n`` words that lie within one text."""
        size = len(self.hashes)
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(size)
        at = np.flatnonzero(left >= n)
        return at, span_hashes(self.hashes, at, at + n)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``size`` bytes; no text is split."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def ragged(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column whose row i holds ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def grouped(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes side by side, and where each group starts in it.

    Places with the same hash keep their order. The places ride in the low bits of the sorted
    values, which is several times faster than an indirect sort; where two hashes differ in those
    bits alone, the indirect sort decides.
    """
    n = len(hashes)
    low = np.uint64((1 << max(n - 1, 1).bit_length()) - 1)
    order = (np.sort((hashes & ~low) | np.arange(n, dtype=np.uint64)) & low).astype(np.int64)
    found = hashes[order]
    new = found[1:] != found[:-1]
    if np.any(new & ((found[1:] & ~low) == (found[:-1] & ~low))):
        order = np.argsort(hashes, kind="stable")
        found = hashes[order]
        new = found[1:] != found[:-1]
    return order, np.flatnonzero(np.concatenate([[n > 0], new]))
