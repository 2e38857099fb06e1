"""Whitening of embedding vectors from exact variances.

Covariances come from the polarisation identity: that of two dimensions is half of what the variance
of their sum exceeds their own variances by. So the only statistics are sums of squares of centred
values, one for each dimension and each sum of two dimensions. Vectors are rounded to multiples of
1/256, which makes all of these sums exact whole numbers, in any order and however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.session import cut_lineage

SCALE = 256
COMPONENTS = 4
ROWS_AT_ONCE = 4096
LEAST_SHARE = 1e-12  # components with less of the largest variance are rounding errors
_LIMBS, _LIMB_BITS = 6, 32
_LONG = 1 << 63


def rounded_vectors(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places of usable vectors, and for each the long values floor(SCALE * entry).

    Vectors that are NULL or hold a NULL, infinite or undefined entry are not usable. Values beyond a
    long are set to its nearest end.
    """
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().fill_null(0).to_numpy()
    entries = vectors.flatten()
    bad = entries.is_null().to_numpy(zero_copy_only=False)
    values = entries.cast(pa.float64()).fill_null(0).to_numpy()
    bad |= ~np.isfinite(values)
    bounds = np.append(0, np.cumsum(sizes))
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.diff(np.append(0, np.cumsum(bad))[bounds]) == 0)
    with np.errstate(over="ignore"):
        scaled = np.floor(SCALE * values)
    whole = np.clip(scaled, -2.0**63, 2.0**63 - 1024).astype(np.int64)  # the doubles next to the ends
    whole[scaled >= 2.0**63] = _LONG - 1
    return np.flatnonzero(usable), [whole[bounds[i]:bounds[i + 1]] for i in np.flatnonzero(usable)]


def _matrices(rows: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Vectors of one length as matrices of bounded size."""
    for at in range(0, len(rows), ROWS_AT_ONCE):
        yield np.stack(rows[at:at + ROWS_AT_ONCE])


def _column_sums(matrix: np.ndarray) -> list[int]:
    """Exact sums of the columns."""
    if not matrix.size or float(np.abs(matrix.astype(np.float64)).max()) * len(matrix) < 2**62:
        return matrix.sum(axis=0).tolist()
    return matrix.astype(object).sum(axis=0).tolist()


def _squares(centred: np.ndarray) -> list[int]:
    """Exact sums of squares of the columns, and of the sums of any two columns (row by row of a triangle)."""
    if float(np.abs(centred.astype(np.float64)).max()) >= 2**24:  # the sum over a block might leave 64 bits
        centred = centred.astype(object)
    out = (centred**2).sum(axis=0).tolist()
    for i in range(centred.shape[1] - 1):
        out += ((centred[:, i:i + 1] + centred[:, i + 1:])**2).sum(axis=0).tolist()
    return out


def _limbs(values: list[int]) -> list[int]:
    """Whole numbers of any size as longs that can be added up one by one."""
    mask = (1 << _LIMB_BITS) - 1
    return [value >> (_LIMB_BITS * k) if k == _LIMBS - 1 else (value >> (_LIMB_BITS * k)) & mask for value in values for k in range(_LIMBS)]


def exact_sums(keys: DataFrame, statistics) -> list[int]:
    """``statistics`` (a function from a matrix to whole numbers) summed up over all stored vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[int] = []
        for batch in batches:
            for matrix in _matrices([_unpacked(key) for key in batch["key"].to_pylist()]):
                found = statistics(matrix)
                total = [a + b for a, b in zip(total, found, strict=True)] if total else found
        limbs = np.array(_limbs(total), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(limbs))), pa.array(limbs)], names=["place", "value"])

    found = keys.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    limbs = found.sort_values("place")["value"].tolist()
    return [sum(int(limbs[i + k]) << (_LIMB_BITS * k) for k in range(_LIMBS)) for i in range(0, len(limbs), _LIMBS)]


def _packed(vector: np.ndarray) -> bytes:
    """The vector in as few bytes as its largest value allows, after a byte that tells how many."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(vector) or (vector.min() >= -(1 << (8 * w - 1)) and vector.max() < 1 << (8 * w - 1)))
    return bytes([width]) + vector.astype(f"<i{width}").tobytes()


def _unpacked(key: bytes) -> np.ndarray:
    return np.frombuffer(key, dtype=f"<i{key[0]}", offset=1).astype(np.int64)


@dataclass(frozen=True)
class Whitening:
    """Where the distinct vectors lie and how they spread: counts, sums and the leading components."""

    n: int
    sums: list[int]
    axes: np.ndarray       # a column for each component, of length 1
    variances: np.ndarray
    shares: np.ndarray     # of the total variance
    identity_error: float = 0.0

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """n * x - S, exact."""
        if self.n * float(np.abs(matrix.astype(np.float64)).max(initial=0)) + max(map(abs, self.sums)) < 2**62:
            return self.n * matrix - np.array(self.sums, dtype=np.int64)
        return self.n * matrix.astype(object) - np.array(self.sums, dtype=object)

    def project(self, matrix: np.ndarray) -> np.ndarray:
        return (self.centred(matrix) / self.n).astype(np.float64) @ self.axes / np.sqrt(self.variances)


def covariance(n: int, residues: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from exact sums of squares of nearly centred values.

    ``residues`` are the sums of those values, which would be 0 if the mean were a whole number.
    """
    d = len(residues)
    total = lambda square, residue: n * square - residue**2  # n**2 times the variance
    own = [total(s, r) for s, r in zip(squares, residues)]
    out, place = np.diag([x / n**2 for x in own]), d
    for i in range(d - 1):
        for j in range(i + 1, d):
            both = total(squares[place], residues[i] + residues[j])
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n**2)
            place += 1
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from each distinct vector of ``embedding`` once; None if there is none.

    Of vectors with different lengths, the most common length counts (the larger of equally common ones).
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_packed(v) for v in rounded_vectors(batch["embedding"])[1]]
            sizes = [(len(key) - 1) // key[0] for key in found]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(sizes, pa.int32())], names=["key", "size"])

    keys = cut_lineage(vectors.select("embedding").mapInArrow(distinct, "key binary, size int").distinct(), "vectors")
    common = keys.where("size > 0").groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    keys, n = keys.where(F.col("size") == common["size"]).select("key"), common["count"]
    sums = exact_sums(keys, _column_sums)
    near = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)  # the nearest whole means
    residues = [s - n * int(m) for s, m in zip(sums, near)]
    spread = covariance(n, residues, exact_sums(keys, lambda matrix: _squares(matrix - near)))
    variances, axes = np.linalg.eigh(spread)
    best = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_SHARE * variances.max()]
    model = Whitening(n, sums, axes[:, best], variances[best], variances[best] / np.trace(spread))
    return Whitening(model.n, model.sums, model.axes, model.variances, model.shares, identity_error(keys, model)) if best else model


def identity_error(keys: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for matrix in _matrices([_unpacked(key) for key in batch["key"].to_pylist()]):
                white = np.column_stack([model.project(matrix), np.ones(len(matrix))])
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    found = keys.mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    moments = found.sort_values("place")["value"].to_numpy().reshape(size + 1, size + 1) / model.n
    return float(np.abs(moments[:size, :size] - np.outer(moments[:size, size], moments[:size, size]) - np.eye(size)).max())


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component: its whitened coordinate, and how unusual the vector is.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Components are numbered from 1 by
    falling variance. ``deviation`` is the exact sum over dimensions of (n * x - S)**2, with n distinct
    vectors and their sums S; NULL where it exceeds a long. ``explained`` is the component's share of all
    variance, ``identity_error`` tells how well whitening worked.

    Repeated vectors weigh once in the fit, and each row is returned. NULL vectors, vectors with NULL or
    non-finite entries and those of another length than most are left out. Directions without variance
    have no whitened coordinate, so a table with a single distinct vector gives no rows.
    """
    model = fit_whitening(vectors, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    count = len(model.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = rounded_vectors(batch["embedding"])
            fits = [i for i, row in enumerate(rows) if len(row) == len(model.sums)]
            for at in range(0, len(fits), ROWS_AT_ONCE):
                part = fits[at:at + ROWS_AT_ONCE]
                matrix = np.stack([rows[i] for i in part])
                centred = model.centred(matrix)
                if float(np.abs(centred.astype(np.float64)).max()) ** 2 * matrix.shape[1] >= 2**62:
                    centred = centred.astype(object)
                deviation = [x if x < _LONG else None for x in (centred**2).sum(axis=1).tolist()]
                ids = batch["vec_id"].take(pa.array(places[part]))
                rows_of = pa.array(np.repeat(np.arange(len(part)), count))
                size = len(part) * count
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rows_of), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(part))),
                     pa.array(np.full(size, model.n)), pa.array(deviation, pa.int64()).take(rows_of), pa.array(model.project(matrix).ravel()),
                     pa.array(np.tile(model.shares, len(part))), pa.array(np.full(size, model.identity_error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "embedding").mapInArrow(whiten, schema)


def whitened_embeddings(spark, tables: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding."""
    return whitened_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
