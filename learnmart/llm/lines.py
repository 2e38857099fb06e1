"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its lower-cased words. Lines with equal sets meet by a hash of the whole set. With
words in one order, rarest first, other similar lines share a word among their first few, so only lines
that meet there are compared. Lengths, the places of the shared word and 64 or 128 bits about the words rule out
nearly all pairs that only chance brought together. The lines that are left meet again, at the first word that they share, with their
texts for the exact comparison. A line goes if any earlier line is similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.postings import hash_ranges, opened, pairs, range_of, sealed, slot_frequencies, slot_of
from learnmart.llm.rows import numbered
from learnmart.llm.text import WIDE_BLOCK_BYTES, Block, blocks, grouped, mix, ranges

PERCENT = 80  # a line of nine words or more may differ in one of them
PAIRS_OF_TEXTS = 4096
LONG = 64  # lines with more words than this get twice as many marks

_SETS = {"key": np.uint64, "doc": np.int64, "row": np.int64, "number": np.int64}
_WORDS = {"hash": np.uint32, "set": np.uint32, "before": np.uint64, "marks": np.uint64, "more": np.uint64, "n": np.int64, "place": np.int64,
          "row": np.int64, "number": np.int64}
_TEXTS = {"meets": np.int64, "doc": np.int64, "row": np.int64, "number": np.int64, "size": np.int64}


class Lines:
    """The lines of a block that have words, as sets of word hashes in order of rarity."""

    def __init__(self, block: Block, frequencies: np.ndarray):
        words = block.words(lower=True)
        starts, _, bounds = block.lines()
        line = np.searchsorted(starts, words.starts, side="right") - 1
        order, first = grouped(words.hashes)
        known = words.hashes[order[first]]
        by_rarity = np.lexsort((known, frequencies[slot_of(known)]))
        rank = np.empty_like(by_rarity)
        rank[by_rarity] = np.arange(len(known))
        entry = np.empty_like(order)
        entry[order] = np.repeat(rank, np.diff(np.append(first, len(order))))
        entry = np.sort((line << 32) + entry)
        entry = entry[np.concatenate([[True], entry[1:] != entry[:-1]])[:len(entry)]]
        self.tokens = known[by_rarity][entry & 0xFFFFFFFF]
        sizes = np.bincount(entry >> 32, minlength=len(starts))
        filled = np.flatnonzero(sizes)
        self.n = sizes[filled]
        self.cuts = np.concatenate([[0], np.cumsum(self.n)])
        self.text = np.searchsorted(bounds, filled, side="right") - 1
        self.number = filled - bounds[self.text]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.tokens), dtype=np.uint64)])
        self.key = mix(np.diff(sums[self.cuts]) + self.n.astype(np.uint64))

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Bits for each line: whether the number of its words that fall to the bit, by their hash, is odd.

        Each bit in which two lines differ stands for at least one word that only one of them has. Long lines
        have 128 bits, in two halves that together (by exclusive or) give the 64 bits of a short line.
        """
        bits = np.uint64(1) << ((self.tokens >> np.uint64(8)) & np.uint64(63))
        if not len(bits):
            return bits, bits
        second = (self.tokens >> np.uint64(14)) & np.uint64(1) & np.repeat(self.n > LONG, self.n).astype(np.uint64)
        return tuple(np.bitwise_xor.reduceat(bits * part, self.cuts[:-1]) for part in (np.uint64(1) - second, second))

    def prefixes(self, lines: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Owner and place of the words to post for some lines.

        A line so short that only an equal one is similar posts none.
        """
        n = self.n[lines]
        sizes = np.where(100 * n < percent * (n + 1), 0, n - -(-percent * n // 100) + 1)
        return np.repeat(lines, sizes), ranges(np.zeros(len(lines), dtype=np.int64), sizes)


def _overlap_needed(total: np.ndarray, percent: int) -> np.ndarray:
    """The least number of shared words for sets with ``total`` words together."""
    return -(-percent * total // (100 + percent))


def _answers(row: np.ndarray, number: np.ndarray, meets: np.ndarray) -> pa.Table:
    return pa.table({"row": row, "number": number, "meets": meets})


def _repeated_sets(group: pa.Table) -> pa.Table:
    """Lines whose word set an earlier line has as well; those with key 0 are known to."""
    key, doc, row, number = opened(group, _SETS)
    order = np.lexsort((number, row, doc, key))
    key = key[order]
    again = order[(key == 0) | np.concatenate([[False], key[1:] == key[:-1]])[:len(key)]]
    return _answers(row[again], number[again], np.zeros(len(again), np.int64))


def _similar_lines(group: pa.Table, percent: int) -> pa.Table:
    """Lines that may be similar to another one, each with the word at which the two meet."""
    part = group["part"][0].as_py()
    hashes, own_set, before, marks, more, n, place, row, number = opened(group, _WORDS)
    # Lines with equal sets take part as one, and all of them are reported if another line is similar.
    # Among themselves they are known by their sets' keys.
    look = hashes.astype(np.uint64) << np.uint64(32) | own_set
    for values in (before, marks, more, n.view(np.uint64), place.view(np.uint64)):
        look = mix(look) + values
    members, first = grouped(mix(look))
    one, sizes = members[first], np.diff(np.append(first, len(members)))
    hashes, before, marks, more, n, place = hashes[one], before[one], marks[one], more[one], n[one], place[one]
    near = np.zeros(len(one), dtype=bool)

    rest = n - place

    def fits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Two similar lines have to meet only at the first word that they share, with all others behind it.
        total = n[a] + n[b]
        needed = _overlap_needed(total, percent)
        kept = np.flatnonzero(np.minimum(rest[a], rest[b]) >= needed)
        a, b, apart = a[kept], b[kept], (total - 2 * needed)[kept]
        one, two = marks[a] ^ marks[b], more[a] ^ more[b]
        differ = np.where(np.minimum(n[a], n[b]) > LONG, np.bitwise_count(one) + np.bitwise_count(two), np.bitwise_count(one ^ two))
        return kept[differ <= apart]

    # Lines that begin with the word and may be similar to the first such line all meet here, so they
    # need no comparison with each other, however many they are.
    order = np.lexsort((place > 0, hashes))
    leader = order[np.searchsorted(hashes[order], hashes)]
    starting = np.flatnonzero((place == 0) & (leader != np.arange(len(one))))
    led = starting[fits(leader[starting], starting)]
    near[led] = near[leader[led]] = True
    kind = np.where(place > 0, 2, 1)
    kind[led] = kind[leader[led]] = 0

    # Every other line is compared with those before it in this order. Lines that share the word before
    # this one as well meet there, so they are passed over.
    order = np.lexsort((before, kind, hashes))
    sorted_hashes, sorted_kind, sorted_before = hashes[order], kind[order], before[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = ((sorted_hashes[1:] != sorted_hashes[:-1]) | (sorted_kind[1:] != sorted_kind[:-1])
               | (sorted_before[1:] != sorted_before[:-1]))
    same_before = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    starts = np.searchsorted(sorted_hashes, sorted_hashes)
    ends = np.choose(sorted_kind, [starts, np.arange(len(order)), same_before])
    for a, b in pairs(starts, ends):
        a, b = order[a], order[b]
        found = fits(a, b)
        near[a[found]] = near[b[found]] = True
    chosen = members[np.repeat(near, sizes)]
    meets = (part << 32) + np.repeat(hashes, sizes)[np.repeat(near, sizes)].astype(np.int64)
    return _answers(row[chosen], number[chosen], meets + 1)


def _word_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a block's texts, text by text, and how many each has."""
    words = block.words(lower=True)
    order, first = grouped(mix(words.hashes + mix(words.text_of().astype(np.uint64))))
    one = np.sort(order[first])
    return words.hashes[one], np.bincount(words.text_of()[one], minlength=block.rows)


def _compared(group: pa.Table, percent: int) -> pa.Table:
    """Lines that are similar to an earlier one, by all their words."""
    meets, doc, row, number, size = opened(group, _TEXTS)
    known = meets == 0
    data = b"".join(pa.decompress(t, s, "zstd", asbytes=True) for t, s in zip(
        group["texts"].to_pylist(), group["bytes"].to_pylist(), strict=True))
    ends = pa.py_buffer(np.concatenate([[0], np.cumsum(size)]))
    sets = [_word_sets(block) for block in blocks(pa.LargeStringArray.from_buffers(len(size), ends, pa.py_buffer(data)))]
    tokens, n = map(np.concatenate, zip(*sets, strict=True))
    cuts = np.concatenate([[0], np.cumsum(n)])
    gone = np.zeros(len(size), dtype=bool)

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        for at in range(0, len(a), PAIRS_OF_TEXTS):
            one, two = a[at:at + PAIRS_OF_TEXTS], b[at:at + PAIRS_OF_TEXTS]
            needed = _overlap_needed(n[one] + n[two], percent)
            use = ~gone[two] & (np.minimum(n[one], n[two]) >= needed)
            one, two, needed = one[use], two[use], needed[use]
            both = np.concatenate([tokens[ranges(cuts[x], n[x])] for x in (one, two)])
            pair = np.concatenate([np.repeat(np.arange(len(x), dtype=np.uint64), n[x]) for x in (one, two)])
            found, first = grouped(mix(both + mix(pair)))
            twice = first[np.diff(np.append(first, len(found))) == 2]
            shared = np.bincount(pair[found[twice]].astype(np.int64), minlength=len(one))
            gone[two[shared >= needed]] = True

    order = np.lexsort((number, row, doc, meets))
    order = order[~known[order]]
    starts, own = np.searchsorted(meets[order], meets[order]), np.arange(len(order))
    compare(order[starts[own > starts]], order[own > starts])  # most copies resemble the first one
    for later, earlier in pairs(starts, np.where(gone[order], starts, own)):
        compare(order[earlier], order[later])
    gone |= known
    return _answers(row[gone], number[gone], np.zeros(gone.sum(), np.int64))


def repeated_lines(rows: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``row`` and ``places``: the numbers, from 0, of the lines to remove from each text.

    ``rows`` has ``row`` (a number), ``doc_id`` and ``text``. See ``remove_repeated_lines``. Joined
    again with the same ``rows``, the result lets Spark shuffle the texts once for both joins.
    """
    parts = hash_ranges(rows)
    frequencies = slot_frequencies(rows, lambda block: block.words(lower=True).hashes)

    def first_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], WIDE_BLOCK_BYTES):
                part = batch.slice(block.first, block.rows)
                lines = Lines(block, frequencies)
                named = part["doc_id"].is_valid().to_numpy(zero_copy_only=False)[lines.text]
                doc, row = part["doc_id"].fill_null(0).to_numpy()[lines.text], part["row"].to_numpy()[lines.text]
                ordered = np.lexsort((lines.number, row, doc))
                ordered = ordered[named[ordered]]
                order, first = grouped(lines.key[ordered])
                new = np.sort(ordered[order[first]])
                key = np.zeros(len(lines.n), np.uint64)  # of lines that repeat one of this block
                key[new] = lines.key[new]
                to = np.where(key == 0, row % parts, range_of(key, parts))
                yield sealed(-1 - to[named], {"key": key[named], "doc": doc[named], "row": row[named], "number": lines.number[named]})
                owner, place = lines.prefixes(new, percent)
                marks, more = lines.marks()
                at = lines.cuts[owner] + place
                yield sealed(range_of(lines.tokens[at], parts), {
                    "hash": lines.tokens[at].astype(np.uint32), "set": lines.key[owner].astype(np.uint32),
                    "before": np.where(place > 0, lines.tokens[at - 1], np.uint64(0)),
                    "marks": marks[owner], "more": more[owner], "n": lines.n[owner], "place": place,
                    "row": row[owner], "number": lines.number[owner]})

    def meet(group: pa.Table) -> pa.Table:
        return _repeated_sets(group) if group["part"][0].as_py() < 0 else _similar_lines(group, percent)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], WIDE_BLOCK_BYTES):
                part = batch.slice(block.first, block.rows)
                starts, ends, bounds = block.lines()
                text = np.repeat(np.arange(block.rows), part["places"].value_lengths().to_numpy())
                number, meets = (part["places"].flatten().field(i).to_numpy() for i in range(2))
                line = bounds[text] + number
                # An equal earlier line stands for a repeated one, which has nothing left to show.
                repeated = np.zeros(len(starts), dtype=bool)
                repeated[line[meets == 0]] = True
                use = (meets == 0) | ~repeated[line]
                text, number, meets, line = text[use], number[use], meets[use], line[use]
                row = part["row"].to_numpy()[text]
                to = np.where(meets == 0, row % parts, (meets - 1) >> 32)
                order = np.argsort(to, kind="stable")
                size = np.where(meets == 0, 0, ends[line] - starts[line])
                found = sealed(to, {"meets": meets, "doc": part["doc_id"].fill_null(0).to_numpy()[text], "row": row, "number": number, "size": size})
                data = block.data[ranges(starts[line[order]], size[order])].tobytes()
                cuts = np.concatenate([[0], np.cumsum(size[order])])[np.searchsorted(to[order], np.append(found["part"].to_numpy(), parts))]
                yield pa.RecordBatch.from_arrays(
                    [*found.columns, pa.array(np.diff(cuts)),
                     pa.array([pa.compress(data[a:b], "zstd", asbytes=True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                    names=[*found.schema.names, "bytes", "texts"])

    answer = "row long, number long, meets long"
    met = (rows.select("row", "doc_id", "text").mapInArrow(first_words, "part long, n long, data binary")
           .groupBy("part").applyInArrow(meet, answer)
           .groupBy("row").agg(F.collect_list(F.struct("number", "meets")).alias("places")))
    return (rows.join(met, "row").mapInArrow(texts, "part long, n long, data binary, bytes long, texts binary")
            .groupBy("part").applyInArrow(lambda group: _compared(group, percent), answer)
            .groupBy("row").agg(F.collect_set("number").alias("places")))


def remove_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with each text's nearly repeated lines taken out, and ``n_lines_removed`` added.

    A line with words goes if an earlier line, in a document with a smaller ``doc_id`` or higher up in
    the same one, has a Jaccard similarity of ``percent`` / 100 or more between their word sets; lines
    are judged on the input. Other lines stay as they are, blank ones too. A NULL text stays NULL. Rows
    without an id lose nothing and cause no removal; rows with the same id count in their order. A column
    ``n_lines_removed`` that ``docs`` already has is replaced. ``docs`` is read several times and has to
    come from stored files.
    """
    kept = [c for c in docs.columns if c != "n_lines_removed"]
    # Other columns travel in one struct, whatever their names are.
    rows = numbered(docs, F.col("doc_id").cast("long").alias("doc_id"), F.col("text"),
                    F.struct(*[F.col(f"`{c}`") for c in kept if c != "text"]).alias("others"))
    found = repeated_lines(rows, percent)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, removed = [], []
            lists = batch["places"].to_pylist()
            for text, places in zip(batch["text"].to_pylist(), lists, strict=True):
                gone = set(places or ())
                out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
                removed.append(len(gone))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()), batch["others"], pa.array(removed, pa.int64())],
                                             names=["text", "others", "n_lines_removed"])

    kind = rows.schema["others"].dataType.simpleString()
    cleaned = rows.join(found, "row", "left").mapInArrow(  # all columns, as in the first join
        remove, f"text string, others {kind}, n_lines_removed long")
    return cleaned.select(*["text" if c == "text" else F.col(f"others.`{c}`") for c in kept], "n_lines_removed")


def documents_without_repeated_lines(spark, tables: str) -> DataFrame:
    """Every document's text without nearly repeated lines, and how many it lost."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return remove_repeated_lines(docs.select("doc_id", "text"))
