"""Collocations: word sequences that occur far more often than their parts would by chance.

Frequent phrases come from Toivonen's method. A sample proposes phrases; one pass over all texts then
counts them and their negative border, the phrases whose parts were proposed but they themselves were
not. Where a border phrase turns out frequent, the sample missed something, and further passes count
the phrases that this opens, until none is left. The result is exact whatever the sample held.

Tasks know proposed phrases by a bit table of at most 16 MB. A wrong hit there only costs a count.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.llm.text import Block, blocks, mix, span_hashes
from learnmart.session import cut_lineage

LONGEST = 5
LEAST_COUNT = 100
BEST = 2_000  # phrases reported for each language
SAMPLE_SHARE = 1 / 32
UNKNOWN_LANGUAGE = "und"

SLOTS_EACH = 32  # of a bit table, for every phrase in it
MOST_TABLE_BITS = 27
_PAGE_BITS = 15  # Spark builds the table in pages of 4 KB
_HELD = 1_500_000
BLOCK = 1 << 20
_LENGTH_MASK = np.uint64(7)  # the low bits of a key hold the number of words

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True


def language_hashes(languages: pa.Array) -> np.ndarray:
    """A 64-bit hash per row; rows without a language share that of UNKNOWN_LANGUAGE."""
    found = languages.fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
    table = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in found.dictionary.to_pylist()]
    return np.array(table, dtype=np.uint64)[found.indices.to_numpy()]


def is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(65 - (8 * len(table)).bit_length())).astype(np.int64)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


class Phrases:
    """The words of a block with the piece of text that each lies in; phrases never leave a piece."""

    def __init__(self, block: Block, languages: np.ndarray):
        self.words = block.words(lower=True, gaps=_GAPS)
        self.text = self.words.text_of()
        self.language = languages[self.text]
        self.piece = np.searchsorted(np.flatnonzero(_BREAKS[block.data]), self.words.starts) + self.text

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        hashes = mix(span_hashes(self.words.hashes, at, at + size) + self.language[at])
        return (hashes & ~_LENGTH_MASK) | np.uint64(size)

    def open(self, known: np.ndarray, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start whose first and last ``size`` - 1 words are known."""
        if size == 1:
            return np.ones(len(self.text), dtype=bool)
        out = np.zeros(len(self.text), dtype=bool)
        last = len(self.text) - size + 1
        if last > 0:
            out[:last] = known[:last] & known[1:last + 1] & (self.piece[:last] == self.piece[size - 1:])
        return out


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def count_phrases(texts: DataFrame, known: np.ndarray | None, counted: np.ndarray | None = None) -> DataFrame:
    """``key`` and ``count`` of the phrases marked in the table ``known``, and of their negative border.

    That is every phrase whose first and last words but one are known. With ``known`` None, all phrases
    count. Phrases that a pass with the table ``counted`` has counted are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush():
            keys, counts = _summed(*map(np.concatenate, zip(*held, strict=True)))
            held.clear()
            for at in range(0, len(keys), 500_000):
                yield pa.RecordBatch.from_arrays([pa.array(keys[at:at + 500_000].view(np.int64)), pa.array(counts[at:at + 500_000])],
                                                 names=["key", "count"])

        for batch in batches:
            languages = language_hashes(batch["lang"])
            for block in blocks(batch["text"], BLOCK):
                found = Phrases(block, languages[block.first:block.first + block.rows])
                now = before = np.zeros(0, dtype=bool)
                for size in range(1, LONGEST + 1):
                    here = found.open(now, size)
                    at = np.flatnonzero(here)
                    keys = found.keys(at, size)
                    now, new = here, np.ones(len(at), dtype=bool)
                    if known is not None:
                        now = here.copy()
                        now[at] = is_marked(known, keys)
                    if counted is not None:
                        old = found.open(before, size)
                        new, before = ~old[at], old.copy()
                        before[at] &= is_marked(counted, keys)
                    held.append(_summed(keys[new], np.ones(int(new.sum()), dtype=np.int64)))
                if sum(len(keys) for keys, _ in held) > _HELD:
                    yield from flush()
        if held:
            yield from flush()

    return texts.mapInArrow(count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def table_bits(keys: DataFrame) -> int:
    """How large a table for some keys should be, as a power of two."""
    return min(MOST_TABLE_BITS, max(_PAGE_BITS, (SLOTS_EACH * keys.count()).bit_length()))


def bit_table(keys: DataFrame, bits: int) -> np.ndarray:
    """A table of 2**bits bits in which the slots of all ``key`` values are set."""
    slot = F.shiftrightunsigned("key", 64 - bits)
    pages = (keys.groupBy(F.shiftright(slot, _PAGE_BITS).alias("page"))
             .agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << _PAGE_BITS) - 1)).alias("bits")).toArrow())
    table = np.zeros((1 << (bits - _PAGE_BITS), 1 << (_PAGE_BITS - 3)), dtype=np.uint8)
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"].to_pylist(), strict=True):
        table[page] = np.frombuffer(bits, dtype=np.uint8)
    return table.ravel()


def frequent_phrases(texts: DataFrame, least: int, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """``key`` and ``count`` of every phrase of up to LONGEST words that occurs ``least`` times or more."""
    extendable = F.col("key").bitwiseAND(int(_LENGTH_MASK)) < LONGEST
    proposed = cut_lineage(count_phrases(texts.sample(sample_share, seed=13), None)
                           .where(extendable & (F.col("count") >= max(2, least * sample_share / 2))), "proposed")
    bits = table_bits(proposed)
    known, counted, found = bit_table(proposed, bits), None, None
    while True:
        new = cut_lineage(count_phrases(texts, known, counted).where(F.col("count") >= least), "phrases")
        found = new if found is None else found.union(new)
        counted, known = known, known | bit_table(new.where(extendable), bits)
        if np.array_equal(known, counted):  # no border phrase was frequent
            return found


def _names(texts: DataFrame, known: np.ndarray, wanted: np.ndarray) -> DataFrame:
    """``key``, ``lang`` and ``phrase`` of ``wanted`` phrases, and the ``words`` of each language with a NULL key.

    ``known`` marks all frequent phrases. A task names each phrase once.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        totals: Counter = Counter()
        kinds = {"key": pa.int64(), "lang": pa.string(), "phrase": pa.string(), "words": pa.int64()}
        out = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=[*kinds])
        for batch in batches:
            names = batch["lang"].fill_null(UNKNOWN_LANGUAGE).to_pylist()
            languages = language_hashes(batch["lang"])
            for block in blocks(batch["text"], BLOCK):
                found = Phrases(block, languages[block.first:block.first + block.rows])
                raw, rows = block.data.tobytes().lower(), []
                starts, ends = found.words.starts, found.words.ends
                here = np.zeros(0, dtype=bool)
                for size in range(1, LONGEST + 1):
                    here = found.open(here, size)
                    at = np.flatnonzero(here)
                    keys = found.keys(at, size)
                    here[at] = is_marked(known, keys)
                    hit = is_marked(wanted, keys)
                    keys, first = np.unique(keys[hit], return_index=True)
                    for key, i in zip(keys.view(np.int64).tolist(), at[hit][first].tolist(), strict=True):
                        if key not in seen:
                            seen.add(key)
                            words = b" ".join(raw[starts[j]:ends[j]] for j in range(i, i + size))
                            rows.append((key, names[block.first + found.text[i]], words.decode(), 0))
                for i, n in enumerate(found.words.counts.tolist()):
                    totals[names[block.first + i]] += n
                if rows:
                    yield out(rows)
        if totals:
            yield out([(None, lang, None, n) for lang, n in totals.items()])

    return cut_lineage(texts.mapInArrow(name, "key long, lang string, phrase string, words long"), "phrase-names")


def named_phrases(texts: DataFrame, frequent: DataFrame, sample_share: float) -> tuple[DataFrame, DataFrame]:
    """The phrases behind ``frequent`` keys as text, and how many words each language has.

    The first table has ``lang``, ``phrase`` (words joined by single spaces) and ``count``. A sample names
    most phrases, so that the pass over all texts has few left to name.
    """
    bits = table_bits(frequent)
    known = bit_table(frequent, bits)
    sampled = _names(texts.sample(sample_share, seed=13), known, known).where("key IS NOT NULL")
    everywhere = _names(texts, known, bit_table(frequent.join(sampled, "key", "left_anti"), bits))
    phrases = (sampled.union(everywhere.where("key IS NOT NULL")).groupBy("key")
               .agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase")))
    return (phrases.join(frequent, "key").select("lang", "phrase", "count"),
            everywhere.where("key IS NULL").groupBy("lang").agg(F.sum("words").alias("n")))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have 2 to LONGEST lower-cased words, occur ``least`` times (``a``) and cross no punctuation
    and no line end. Cut in two, the parts occur ``l`` and ``r`` times among the language's ``n`` words;
    the score is 1000 * a * n / (l * r), rounded down, at the cut where it is lowest. A phrase that only
    ever occurs inside one longer phrase is left out. Ties go to the more frequent phrase, then to byte
    order.

    ``docs`` has ``text`` and ``lang``. NULL texts are empty, a NULL language is ``und``, repeated rows
    count again, and other columns play no part.
    """
    texts = docs.select(F.col("lang").cast("string").alias("lang"), "text")
    frequent = cut_lineage(frequent_phrases(texts, least, sample_share), "frequent")
    phrases, totals = named_phrases(texts, frequent, sample_share)
    phrases = cut_lineage(phrases.withColumn("words", F.split("phrase", " ")), "phrases")
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    size = F.size("words")
    longer = phrases.where(size > 2)
    inside = (longer.select("lang", part(F.lit(1), size - 1).alias("phrase"), "count")
              .union(longer.select("lang", part(F.lit(2), size - 1), "count")))
    whole = phrases.where(size > 1).join(inside.distinct(), ["lang", "phrase", "count"], "left_anti")
    cuts = (whole.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                    part(F.col("cut") + 1, size - F.col("cut")).alias("rest")))
    counts = phrases.select("lang", "phrase", "count")
    parted = (cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .join(totals, "lang").withColumn("score", F.expr(EXACT_SCORE)))
    scored = (parted.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


EXACT_SCORE = "(1000BD * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"


def document_collocations(spark, tables: str) -> DataFrame:
    """The 2000 strongest collocations of every language in the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
