"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Documents with equal n-gram sets are one class from the start. Between classes, candidates come from
prefixes: with n-grams in a common order, rarest first, two similar sets must share an n-gram among
their first few. A document whose prefix looks costly takes a longer one and asks for several shared
n-grams instead of one; the estimate comes from how common its n-grams are.

Most similar documents are copies of one text. So each class first follows the single class that shares
most of its prefix, which gives families, and all members of a family are compared in one place by the
few n-grams in which they differ. Only candidates from different families then meet one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.graph import components
from learnmart.llm.postings import (hash_ranges, least_difference, opened, pairs, range_of, sealed, slot_frequencies, slot_of,
                                    small_counts)
from learnmart.llm.text import Block, blocks, grouped, mix, ragged, ranges, span_hashes
from learnmart.session import cut_lineage

MOST_MATCHES = 12
PARTNERS = 500
FAMILY = 10_000

# What an entry says of its set. With the hash range, half of an n-gram's hash tells it from others.
_ENTRY = {"hash": np.uint32, "doc": np.int64, "component": np.int64, "n": np.int64, "matches": np.int32, "counts": np.dtype("V16")}


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of lower-cased words as (row in the block, hash), by row.

    A text with fewer than ``size`` words has its whole sequence as the only one.
    """
    words = block.words(lower=True)
    at, hashes = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    row = np.append(words.text_of()[at], short)
    hashes = np.append(hashes, span_hashes(words.hashes, words.bounds[short], words.bounds[short + 1]))
    order, first = grouped(mix(hashes + mix(row.astype(np.uint64))))
    keep = order[first]
    keep = keep[np.argsort(row[keep], kind="stable")]
    return row[keep], hashes[keep]


def choose_prefix(frequencies: np.ndarray, percent: int) -> tuple[int, int]:
    """Prefix length and matches to ask for, given the set's n-gram frequencies in prefix order.

    Asking for m matches takes m - 1 more n-grams. Posting an n-gram and reading an entry of its list
    cost one each, comparing a candidate as much as the set is large. About one in ten chance
    candidates has one more n-gram in common.
    """
    n = len(frequencies)
    needed = -(-percent * n // 100)
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    entries = np.cumsum(frequencies - 1.0)[n - needed + matches - 1]
    best = int(np.argmin(matches + entries + n * entries * 0.1 ** (matches - 1.0))) + 1
    return n - needed + best, best


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: ``n`` n-grams, two sums that identify the set, 32 small counts, prefix and ``matches``."""
    frequencies = np.maximum(slot_frequencies(docs, lambda block: shingles(block, size)[1]), 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                row, hashes = shingles(block, size)
                bounds = np.searchsorted(row, np.arange(block.rows + 1))
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (hashes, mix(hashes))]
                common = frequencies[slot_of(hashes)]
                prefixes, matches = [], np.zeros(block.rows, dtype=np.int32)
                for i in range(block.rows):
                    own, often = hashes[bounds[i]:bounds[i + 1]], common[bounds[i]:bounds[i + 1]]
                    if 100 * len(own) < percent * (len(own) + 1):
                        prefixes.append(own[:0])  # only an equal set is similar enough
                        continue
                    order = np.lexsort((own, often))
                    length, matches[i] = choose_prefix(often[order], percent)
                    prefixes.append(own[order[:length]])
                cuts = np.cumsum([0, *map(len, prefixes)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, block.rows), pa.array(np.diff(bounds), pa.int64()),
                     *[pa.array(np.diff(s[bounds]).view(np.int64)) for s in sums],
                     pa.array(list(map(bytes, small_counts(row, hashes, block.rows, 32))), pa.binary()), pa.array(matches),
                     ragged(np.concatenate(prefixes).view(np.int64), cuts, pa.int64())],
                    names=["doc_id", "n", "sum1", "sum2", "counts", "matches", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n long, sum1 long, sum2 long, counts binary, matches int, prefix array<long>")


def _post(parts: int):
    """Prefixes by hash range, one entry for each n-gram."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["prefix"].flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(len(batch)), batch["prefix"].value_lengths().to_numpy())
            counts = np.frombuffer(b"".join(batch["counts"].to_pylist()), _ENTRY["counts"])
            details = {name: batch[name].to_numpy()[owner] for name in ("doc", "component", "n", "matches")}
            yield sealed(range_of(hashes, parts), {"hash": hashes.astype(np.uint32), **details, "counts": counts[owner]})

    return post


def _posted(group: pa.Table) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Hashes, the set that each belongs to, and the sets' details."""
    hashes, *details = opened(group, _ENTRY)
    details = dict(zip(list(_ENTRY)[1:], details, strict=True))
    look = details["matches"].astype(np.uint64)
    for values in (details["doc"], details["n"], *details["counts"].view(np.int64).reshape(-1, 2).T):
        look = mix(look) + values.astype(np.uint64)
    order, first = grouped(mix(look))
    owner = np.empty_like(order)
    owner[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    return hashes, owner, {name: values[order[first]] for name, values in details.items()}


def _near(sets: dict[str, np.ndarray], percent: int):
    """A test of pairs of sets by what similar ones must have in common: their sizes and most of their counts."""
    counts = sets["counts"].view(np.uint8).reshape(-1, 16)

    def near(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        a, b = sets["n"][low], sets["n"][high]
        out = np.minimum(a, b) * 100 >= percent * np.maximum(a, b)
        left = np.flatnonzero(out)
        for at in range(0, len(left), 1 << 16):
            part = left[at:at + (1 << 16)]
            differ = least_difference(counts[low[part]], counts[high[part]])
            out[part] = differ * (100 + percent) <= (a[part] + b[part]) * (100 - percent)
        return out

    return near


def _leaders(percent: int):
    """Group function: each document beside the first one that has the same n-gram in its prefix, if they may be similar."""

    def lead(group: pa.Table) -> pa.Table:
        hashes, owner, sets = _posted(group)
        order = np.lexsort((sets["doc"][owner], hashes))
        hashes, owner = hashes[order], owner[order]
        first = np.flatnonzero(np.concatenate([[len(hashes) > 0], hashes[1:] != hashes[:-1]]))
        leader = np.repeat(owner[first], np.diff(np.append(first, len(hashes))))
        other = np.flatnonzero(sets["doc"][owner] != sets["doc"][leader])
        other = other[_near(sets, percent)(leader[other], owner[other])]
        return pa.table({"a": sets["doc"][leader[other]], "b": sets["doc"][owner[other]], "shared": np.ones(len(other), np.int64),
                         "matches": np.ones(len(other), np.int32)})

    return lead


def _strangers(percent: int):
    """Group function: pairs of different components that share prefix n-grams and may be similar.

    Sizes and counts rule out most pairs here: similar sets differ in few n-grams.
    """

    def pair(group: pa.Table) -> pa.Table:
        hashes, owner, sets = _posted(group)
        near, size = _near(sets, percent), len(sets["doc"])
        order = np.lexsort((sets["component"][owner], hashes))
        hashes, owner = hashes[order], owner[order]
        component = sets["component"][owner]
        place = np.arange(len(order))
        run = np.append(np.flatnonzero((hashes[1:] != hashes[:-1]) | (component[1:] != component[:-1])) + 1, len(order))
        behind = run[np.searchsorted(run, place, side="right")] if len(order) else place
        found = [np.zeros((0, 3), dtype=np.int64)]
        # Partners are the entries of the same n-gram that follow one's own component.
        for left, right in pairs(behind, np.searchsorted(hashes, hashes, side="right")):
            left, right = owner[left], owner[right]
            low, high = np.minimum(left, right), np.maximum(left, right)
            keys = np.sort(low.astype(np.int64) * size + high)
            first = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
            shared = np.diff(np.append(first, len(keys)))
            low, high = np.divmod(keys[first], size)
            found.append(np.column_stack([low, high, shared])[near(low, high)])
        low, high, shared = np.concatenate(found).T
        doc = sets["doc"]
        return pa.table({"a": np.minimum(doc[low], doc[high]), "b": np.maximum(doc[low], doc[high]), "shared": shared,
                         "matches": np.minimum(sets["matches"][low], sets["matches"][high]).astype(np.int32)})

    return pair


def _places(candidates: DataFrame, partners: int) -> DataFrame:
    """For every ``a``, in how many ``places`` it meets its ``b``, so that about ``partners`` come to each."""
    return candidates.groupBy("a").agg(F.ceil(F.count("*") / partners).alias("places"))


def family_links(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever similar sets connect, one fewer than there are sets at most.

    Each of ``sets`` holds the n-grams in which a member differs from one common set, ``sizes`` the members'
    own sizes. What most members differ in is taken out first: the rest then counts the differences from a
    typical member. Two members that have no such difference in common differ in the sum of both.
    """
    members = len(sets)
    hashes = np.concatenate(sets)
    owner = np.repeat(np.arange(members), [len(own) for own in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[len(hashes) > 0], hashes[1:] != hashes[:-1]])[:len(hashes)])
    often = np.diff(np.append(first, len(hashes)))
    usual = 2 * often > members
    # Of a usual n-gram, the members without it differ.
    missing = [np.setdiff1d(np.arange(members), owner[at:at + n], assume_unique=True) for at, n in zip(first[usual], often[usual], strict=True)]
    rare = ~np.repeat(usual, often)
    feature = np.append(np.repeat(np.arange(len(first)), often)[rare], np.repeat(np.flatnonzero(usual), [len(m) for m in missing]))
    owner = np.concatenate([owner[rare], *missing]).astype(np.int64)
    order = np.argsort(feature, kind="stable")
    feature, owner = feature[order], owner[order]
    starts, ends = np.searchsorted(feature, feature), np.searchsorted(feature, feature, side="right")
    by_owner = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[by_owner], np.arange(members + 1))

    # Similar: (100 + percent) * differences <= (100 - percent) * both sizes.
    excess = (100 + percent) * np.diff(cuts) - (100 - percent) * sizes
    centre = int(np.argmin(excess))
    near = excess + excess[centre] <= 0
    near[centre] = True
    group = np.where(near, centre, np.arange(members))
    links = [(centre, int(i)) for i in np.flatnonzero(near) if i != centre]
    # Sets that are similar without a common difference are both near the centre.
    for i in np.flatnonzero(~near):
        own = by_owner[cuts[i]:cuts[i + 1]]
        shared = np.zeros(members, dtype=np.int64)
        for at in range(0, len(own), 256):
            part = own[at:at + 256]
            shared += np.bincount(owner[ranges(starts[part], ends[part] - starts[part])], minlength=members)
        similar = np.flatnonzero((excess[i] + excess <= 2 * (100 + percent) * shared) & (group != group[i]))
        joined, one = np.unique(group[similar], return_index=True)
        links += [(int(i), int(similar[k])) for k in one]
        group[np.isin(group, joined)] = group[i]
    return links


def _linked_families(docs: DataFrame, families: DataFrame, large: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect what similar members ``b`` of each family ``a`` connect.

    A family of ``large`` meets in several ``places``, its first member in all of them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, ids, sets, sizes = None, [], [], []

        def links() -> pa.RecordBatch:
            found = [(ids[i], ids[j]) for i, j in family_links(sets, np.array(sizes), percent)] if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(2)], names=["a", "b"])

        for batch in batches:
            doc, a, place = (batch[c].to_pylist() for c in ("doc_id", "a", "place"))
            for block in blocks(batch["text"]):
                row, hashes = shingles(block, size)
                cuts = np.searchsorted(row, np.arange(block.rows + 1))
                for i in range(block.rows):
                    own, at = hashes[cuts[i]:cuts[i + 1]], block.first + i
                    if here != (a[at], place[at]):
                        yield links()
                        here, common, ids, sets, sizes = (a[at], place[at]), own.copy(), [], [], []
                    if len(own):
                        ids.append(doc[at])
                        sets.append(np.setxor1d(own, common, assume_unique=True))
                        sizes.append(len(own))
        yield links()

    some_place = F.array(F.pmod(F.xxhash64("b"), F.coalesce("places", F.lit(1))))
    place = F.explode(F.when(F.expr("a = b AND places > 1"), F.sequence(F.lit(0).cast("long"), F.col("places") - 1)).otherwise(some_place))
    return (docs.select(F.col("doc_id").cast("long"), "text").join(families, F.col("doc_id") == F.col("b")).join(large, "a", "left")
            .select("doc_id", "text", "a", place.alias("place")).repartition("a", "place").sortWithinPartitions("a", "place", "doc_id")
            .mapInArrow(compare, "a long, b long"))


def _similar(candidates: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of a stored table whose texts' n-gram sets really are similar enough.

    Each ``b`` travels to its ``a``. One with many partners waits for them in several places.
    """
    places = _places(candidates, PARTNERS)
    first = places.select(F.col("a").alias("doc_id"), "a", F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"),
                          F.lit(False).alias("later"))
    later = candidates.join(places, "a").select(F.col("b").alias("doc_id"), "a", F.pmod(F.xxhash64("b"), "places").alias("place"),
                                                F.lit(True).alias("later"))
    meetings = cut_lineage(first.union(later), "meetings")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting = None, []  # several sets wait if an id has several rows
        for batch in batches:
            found = []
            ids, a, place, later = (batch[c].to_pylist() for c in ("doc_id", "a", "place", "later"))
            for block in blocks(batch["text"]):
                row, hashes = shingles(block, size)
                cuts = np.searchsorted(row, np.arange(block.rows + 1))
                for i in range(block.rows):
                    own, at = hashes[cuts[i]:cuts[i + 1]], block.first + i
                    if here != (a[at], place[at]):
                        here, waiting = (a[at], place[at]), []
                    if not later[at]:
                        waiting.append(own.copy())
                        continue
                    for other in waiting:
                        shared = len(np.intersect1d(own, other, assume_unique=True))
                        if 100 * shared >= percent * (len(own) + len(other) - shared):
                            found.append((a[at], ids[at]))
                            break
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(2)], names=["a", "b"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(meetings, "doc_id").repartition("a", "place")
            .sortWithinPartitions("a", "place", "later").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``size``-word n-grams have a Jaccard similarity of
    ``percent`` / 100 or more; ``component_id`` is the smallest id that links lead to. Texts without
    words have no n-grams and no links. Rows without an id get no component and link nothing. An id
    on several rows links whatever any of them links.
    """
    sets = cut_lineage(shingle_sets(docs, size, percent), "sets")
    named = sets.where("doc_id IS NOT NULL AND n > 0")
    classes = cut_lineage(named.groupBy("n", "sum1", "sum2").agg(F.min(F.struct("doc_id", "matches", "prefix", "counts")).alias("first"))
                          .select("n", "sum1", "sum2", F.col("first.doc_id").alias("doc"), "first.matches", "first.prefix",
                                  "first.counts"), "classes")
    open_classes = classes.where("matches > 0").withColumn("component", F.col("doc"))
    parts = 1 + hash_ranges(docs) // 4

    def candidates(rows: DataFrame, pair) -> DataFrame:
        return (rows.select("doc", "component", "n", "matches", "counts", "prefix").mapInArrow(_post(parts), "part long, n long, data binary")
                .groupBy("part").applyInArrow(pair, "a long, b long, shared long, matches int")
                .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("matches").alias("matches")))

    closest = (candidates(open_classes, _leaders(percent)).groupBy("b").agg(F.max(F.struct("shared", F.negate("a").alias("a"))).alias("best"))
               .select(F.negate("best.a").alias("a"), "b"))
    families = cut_lineage(components(closest).select(F.col("component").alias("a"), F.col("node").alias("b")), "families")
    large = cut_lineage(_places(families, FAMILY).where("places > 1"), "large-families")
    links = cut_lineage(_linked_families(docs, families, large, size, percent), "links")

    # Members of a family that met in one place need no further comparison; of others, those already linked.
    spread = large.join(families, "a").select(F.col("b").alias("node"))
    settled = (families.select(F.col("b").alias("node"), F.col("a").alias("component")).join(spread, "node", "left_anti")
               .union(components(links.join(spread.toDF("a"), "a", "left_semi")).select("node", "component")))
    linked = open_classes.drop("component").join(settled, F.col("doc") == F.col("node"), "left")
    apart = candidates(linked.withColumn("component", F.coalesce("component", "doc")), _strangers(percent)).where("shared >= matches").select("a", "b")
    of_class = sets.join(classes.select("n", "sum1", "sum2", "doc"), ["n", "sum1", "sum2"], "left")
    same_id = (of_class.where("doc IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
               .agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a <> b").select("a", "b"))
    found = components(links.union(_similar(cut_lineage(apart, "apart"), docs, size, percent)).union(same_id))
    return (of_class.join(found, F.col("doc") == F.col("node"), "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc", "doc_id")).alias("component_id")))


def near_duplicate_documents(spark, tables: str) -> DataFrame:
    """Every document's near-duplicate group: three-word n-grams, Jaccard similarity of 0.9 or more."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), size=3, percent=90)


def first_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row for each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without an id stay. Of several rows with that id, any one stays.
    """
    found = cut_lineage(near_duplicates(docs, size, percent).where("doc_id IS NOT NULL"), "groups")
    later = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    repeated = cut_lineage(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
