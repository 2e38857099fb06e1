"""Benchmark items inside documents, found by a size-partitioned MinHash containment search.

Texts are sets of five-word shingles. A document's sketch divides the range of hashes into buckets and
keeps the smallest hash of each (one-permutation MinHash). An ordinary sketch of fixed length would
miss a short item in a long document, so documents are partitioned by size and each partition has
buckets in proportion. How many is worked out from the shortest item, so that a contained item loses
all its shingles from a sketch with a probability below ``MISS``. Items that meet a sketch are then
compared with the document's whole shingle set.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.session import cut_lineage

SHINGLE = 5
PERCENT = 80
MISS = 1e-6


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, size: int = SHINGLE) -> Column:
    """Distinct hashes of all runs of ``size`` lower-cased words, sorted.

    A text with fewer words has its whole sequence as the only one; without words there are none.
    """

    def hashes(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
        return (F.when(F.size(words) >= size, runs).when(F.size(words) > 0, F.array(F.xxhash64(words)))
                .otherwise(F.array().cast("array<bigint>")))

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    return F.array_sort(F.array_distinct(_let(words, hashes)))


def bucket_bits(shared: int, miss: float = MISS) -> int:
    """How much finer than the document's size, in powers of two, buckets must be.

    With l shingles for each bucket, a shingle is its bucket's smallest with probability
    (1 - exp(-l)) / l. All of ``shared`` shingles may fail to be so with probability ``miss``.
    """
    bits = -4
    while bits < 40 and (1 - (1 - math.exp(-2.0**-bits)) / 2.0**-bits) ** max(shared, 1) > miss:
        bits += 1
    return bits


def sketch(hashes: Column, finer: int) -> Column:
    """The smallest hash of each bucket; ``hashes`` is sorted."""

    def smallest(found: Column) -> Column:
        bits = F.greatest(F.lit(1), F.ceil(F.log2(F.greatest(F.size(found), F.lit(1)))) + finer).cast("int")
        return _let(64 - bits, lambda shift: F.filter(found, lambda h, i: (i == 0) | (
            F.call_function("shiftrightunsigned", h, shift)
            != F.call_function("shiftrightunsigned", F.get(found, i - 1), shift))))

    return _let(hashes, smallest)


def contained_items(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of a document and an item most of whose shingles the document holds.

    Returns ``doc_id``, ``item_id`` and ``containment`` (the share of the item's distinct shingles, at
    least ``percent`` / 100). Items and documents without words or without an id take no part. Rows
    that share an id count as one text each, and the best of them counts. An item of fewer than five
    words is found only in a text of just these words.
    """
    parts = cut_lineage(items.where("item_id IS NOT NULL").select("item_id", shingle_hashes(F.col("text")).alias("hashes"))
                        .where(F.size("hashes") > 0).distinct()
                        .select("item_id", F.size("hashes").alias("size"), F.xxhash64("hashes").alias("version"),
                                F.explode("hashes").alias("hash")), "items")
    shortest = parts.agg(F.min("size")).first()[0] or 1
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    keys = parts.select("hash").distinct()
    sketches = (texts.select("doc_id", shingle_hashes(F.col("text")).alias("hashes"))
                .select("doc_id", F.explode(sketch(F.col("hashes"), bucket_bits(-(-percent * shortest // 100)))).alias("hash")))
    met = cut_lineage(sketches.join(keys, "hash", "left_semi").select("doc_id").distinct(), "candidates")
    whole = (texts.join(met, "doc_id", "left_semi")
             .select("doc_id", F.xxhash64("text").alias("row"), F.explode(shingle_hashes(F.col("text"))).alias("hash")).distinct())
    return (whole.join(parts, "hash").groupBy("doc_id", "row", "item_id", "version", "size").agg(F.count("*").alias("shared"))
            .where(F.col("shared") * 100 >= F.col("size") * percent)
            .groupBy("doc_id", "item_id").agg(F.max(F.col("shared") / F.col("size")).alias("containment")))


def without_items(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose id has no item in it, all columns unchanged."""
    found = cut_lineage(contained_items(docs, items, percent).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_items(spark, tables: str) -> DataFrame:
    """All benchmark items that documents contain."""
    return contained_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
