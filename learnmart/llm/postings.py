"""Exchange of hashed features between documents in packed form.

A task that reads documents emits one row for each block of texts and range of hashes, holding its
postings as arrays. Grouping by range brings equal hashes together in small tables, whose number
grows with the text, so that each fits in memory at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.text import Block, blocks, ragged, ranges

RANGE_BYTES = 16 << 20
FREQUENCY_BITS = 19
PAIRS_AT_ONCE = 1 << 20

# Sum of the differences between the two 4-bit counts of two bytes; counts wrap around at 16.
_STEPS = np.minimum(np.arange(16), 16 - np.arange(16)).astype(np.uint8)
_BYTES = np.arange(256)
_DISTANCE = (_STEPS[(_BYTES[:, None] - _BYTES) & 15] + _STEPS[((_BYTES[:, None] >> 4) - (_BYTES >> 4)) & 15]).ravel()


def hash_ranges(docs: DataFrame, bytes_each: int = RANGE_BYTES) -> int:
    """How many hash ranges to use: one for every ``bytes_each`` bytes of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + total // bytes_each


def range_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The range of every hash, by its upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packed(parts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per value of ``parts`` with the other columns' values as arrays, in their order."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    first = np.flatnonzero(np.concatenate([[len(parts) > 0], parts[1:] != parts[:-1]]))
    bounds = pa.array(np.append(first, len(parts)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(values[order])) for values in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(parts[first], pa.int64()), *lists], names=["part", *columns])


def unpacked(group: pa.Table, *names: str) -> list[np.ndarray]:
    """The packed columns of a group as flat arrays."""
    return [np.concatenate([np.zeros(0, group.schema.field(n).type.value_type.to_pandas_dtype()),
                            *[c.flatten().to_numpy() for c in group[n].chunks]]) for n in names]


def sealed(parts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per value of ``parts`` with the other columns' values as compressed bytes.

    Bytes of equal weight lie together, so that small numbers take little room whatever their type.
    """
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    first = np.flatnonzero(np.concatenate([[len(parts) > 0], parts[1:] != parts[:-1]])[:len(parts)])
    bounds = np.append(first, len(parts))
    planes = [np.ascontiguousarray(v[order]).view(np.uint8).reshape(len(parts), v.itemsize) for v in columns.values()]
    data = [pa.compress(b"".join(p[a:b].T.tobytes() for p in planes), "zstd", asbytes=True)
            for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[first], pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(data, pa.binary())],
        names=["part", "n", "data"])


def opened(group: pa.Table, types: dict[str, type]) -> list[np.ndarray]:
    """The columns that ``sealed`` stored, given their types in the same order, as flat arrays."""
    widths = [np.dtype(kind).itemsize for kind in types.values()]
    found = [[np.zeros(0, kind)] for kind in types.values()]
    for n, data in zip(group["n"].to_pylist(), group["data"].to_pylist(), strict=True):
        raw, at = np.frombuffer(pa.decompress(data, n * sum(widths), "zstd", asbytes=True), np.uint8), 0
        for values, kind, width in zip(found, types.values(), widths, strict=True):
            values.append(np.ascontiguousarray(raw[at:at + n * width].reshape(width, n).T).view(kind).ravel())
            at += n * width
    return [np.concatenate(values) for values in found]


def pairs(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Entry i beside each of the entries starts[i] to ends[i], in portions of bounded size."""
    counts = ends - starts
    cuts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum(), PAIRS_AT_ONCE))
    edges = np.unique(np.concatenate([[0], cuts, [len(counts)]]))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        yield np.repeat(np.arange(low, high), counts[low:high]), ranges(starts[low:high], counts[low:high])


def small_counts(owner: np.ndarray, hashes: np.ndarray, owners: int, counts: int) -> np.ndarray:
    """Per owner, ``counts`` (a power of 2) counts of 4 bits, two to a byte, of the features that fall to each by their hash."""
    slot = owner * counts + ((hashes >> np.uint64(8)) & np.uint64(counts - 1)).astype(np.int64)
    total = (np.bincount(slot, minlength=counts * owners) & 15).astype(np.uint8).reshape(owners, counts // 2, 2)
    return total[:, :, 0] + 16 * total[:, :, 1]


def least_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of ``small_counts`` side by side: the least number of features that only one of the two has."""
    return _DISTANCE[a.astype(np.int64) * 256 + b].sum(axis=1, dtype=np.int64)


def slot_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def slot_frequencies(docs: DataFrame, features: Callable[[Block], np.ndarray]) -> np.ndarray:
    """How often features of each of 2**FREQUENCY_BITS hash slots occur, over all documents.

    The table has a fixed size, so that every task can hold it. It only has to tell common features
    from rare ones: any order of features gives right results.
    """
    width = 1 << 13

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                total += np.bincount(slot_of(features(block)), minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total) // width)), ragged(total, np.arange(0, len(total) + 1, width), pa.int64())],
            names=["part", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(chunk.flatten().to_numpy().reshape(-1, width).sum(axis=0) for chunk in group["counts"].chunks)
        return pa.table({"part": group["part"][:1], "counts": ragged(total, np.array([0, width]), pa.int64())})

    found = (docs.select("text").mapInArrow(count, "part long, counts array<long>").groupBy("part")
             .applyInArrow(add, "part long, counts array<long>").toPandas().sort_values("part"))
    return np.concatenate(found.counts.tolist()) if len(found) else np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
