"""How likely each document is: a byte model by partial matching, and word frequencies beside it.

One pass over the training texts counts byte sequences and words, and all counts stay in a stored
table. Tasks hold the most frequent sequences and words only; the others that documents contain are
looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.lookup import Lookup
from learnmart.llm.ppm import ORDER, ContextTrie, byte_grams
from learnmart.llm.text import blocks, grouped, mix
from learnmart.llm.toxicity import in_fold
from learnmart.session import cut_lineage

MAX_HELD = 1 << 21
SHORT = 3  # UTF-8 allows a few million sequences of so many bytes, however large the corpus
GROUP = 1 << 17
FREQUENT_SHARE = 1 << 20
BLOCK = 1 << 20
TEXT, WORD, BYTES = range(3)
END = np.uint64(0x5EED0FEED5EED0FE)  # stands for the end of a text among the word hashes

_FLUSH = 3_000_000
_SUMMED_AT_ONCE = 250_000


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[len(values) > 0], values[1:] != values[:-1]]))
    return values[first], np.diff(np.append(first, len(values))).astype(np.int32)


def summed_tallies(tallies: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sums of several tallies, in the order of the keys and a range of keys at a time.

    Only the tallies themselves are ever held whole.
    """
    longest = max((keys for keys, _ in tallies), key=len)
    edges = longest[::max(1, _SUMMED_AT_ONCE // len(tallies))][1:]
    cuts = [[0, *np.searchsorted(keys, edges), len(keys)] for keys, _ in tallies]
    for i in range(len(edges) + 1):
        parts = [(keys[at[i]:at[i + 1]], counts[at[i]:at[i + 1]]) for (keys, counts), at in zip(tallies, cuts, strict=True)]
        keys, counts = map(np.concatenate, zip(*parts, strict=True))
        yield _sum_by_key(keys, counts.astype(np.int64))


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Rows (``kind``, ``key``, ``count``): WORD with lower-case hashes, BYTES with sequences of ORDER + 1 bytes.

    The end of a text counts as a word and as a byte. Counts are summed within a task first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {WORD: [], BYTES: []}

        def flush(kind):
            for keys, counts in summed_tallies(held[kind]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)],
                    names=["kind", "key", "count"])
            held[kind] = []

        for batch in batches:
            for block in blocks(batch["text"]):
                words = block.words(lower=True).hashes
                held[WORD].append(_tally(np.append(words, np.full(block.rows, END))))
                held[BYTES].append(_tally(byte_grams(block)[0]))
                for kind, parts in held.items():
                    if sum(len(keys) for keys, _ in parts) > _FLUSH:
                        yield from flush(kind)
        for kind, parts in held.items():
            if parts:
                yield from flush(kind)

    return (docs.select("text").mapInArrow(count, "kind int, key long, count long")
            .groupBy("kind", "key").agg(F.sum("count").alias("count")))


def _arrays(frame: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The two columns of ``frame``, keys and values, in the order of the keys."""
    keys, values = (column.to_numpy() for column in frame.toArrow().columns)
    keys = keys.astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], values[order]


def _shortened(keys: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the last ``size`` bytes of some sequences."""
    return _sum_by_key(keys & np.uint64((1 << (8 * size)) - 1), counts)


def held_sequences(sequences: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` of the most frequent ``sequences``, and log10 of their last byte's probability."""
    step = F.floor(4 * F.log2("count"))
    sizes = sequences.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
    least = max([0, *(sizes.loc[sizes["count"].cumsum() > most, "step"] + 1)])
    context = F.shiftright("key", 8).alias("context")
    shares = sequences.groupBy(context).agg((F.sum("count") + F.count("*")).alias("all"))
    return _arrays(sequences.where(step >= int(least)).select("key", "count", context).join(shares, "context")
                   .select("key", F.log10(F.col("count") / F.col("all"))))


def sequence_scores(sequences: DataFrame, asked: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of its last byte, for every distinct ``key`` of ``asked``.

    All contexts of SHORT bytes or more that a sequence can fall back to end in the same SHORT bytes,
    so sequences are grouped by these. The counts for shorter contexts go to every group.
    """
    keys, counts = _arrays(sequences.groupBy(F.expr(f"key & {(1 << 8 * SHORT) - 1}L")).agg(F.sum("count")))
    short = [_shortened(keys, counts, size) for size in range(1, SHORT + 1)]

    def score(group: pa.Table) -> pa.Table:
        keys, counts = group["key"].to_numpy().view(np.uint64), group["count"].to_numpy()
        wanted, trained = keys[counts == 0], counts > 0
        if not len(wanted):
            return pa.table({"key": pa.array([], pa.int64()), "value": pa.array([], pa.float64())})
        longer = [_shortened(keys[trained], counts[trained], size) for size in range(SHORT + 1, ORDER + 2)]
        return pa.table({"key": wanted.view(np.int64), "value": ContextTrie([*short, *longer]).score(wanted)})

    groups = 1 + (sequences.count() + asked.agg(F.approx_count_distinct("key")).first()[0]) // GROUP
    ending = F.expr(f"shiftright(key, 8) & {(1 << 8 * SHORT) - 1}L")
    return (sequences.select("key", "count").union(asked.select("key").distinct().select("key", F.lit(0).cast("long")))
            .groupBy(F.pmod(F.xxhash64(ending), F.lit(groups))).applyInArrow(score, "key long, value double"))


def score_documents(docs: DataFrame, training: DataFrame, max_held: int = MAX_HELD) -> DataFrame:
    """One row per document with the log10 probability of its text under two models.

    ``score`` comes from the byte model, ``base_score`` from add-one smoothed word frequencies of
    ``training``. ``n_tokens`` counts the words and the end, ``n_known`` those seen in training and
    ``train_tokens`` all training tokens. A NULL text counts as empty; repeated rows stay apart.
    Tasks hold at most ``max_held`` byte sequences, which does not change any score.
    """
    counts = cut_lineage(corpus_counts(training), "corpus-counts")
    sequences = counts.where(F.col("kind") == BYTES)
    held, held_logs = held_sequences(sequences, max_held)
    words = counts.where(F.col("kind") == WORD)
    total, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = F.col("count") >= total / FREQUENT_SHARE  # holds for FREQUENT_SHARE words at most
    common, common_counts = _arrays(words.where(frequent).select("key", "count"))
    common_logs = np.log10(common_counts + 1.0)
    unit = float(np.log10(total + kinds + 1.0))
    names = ["row", "doc_id", "kind", "key", "times", "n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = Lookup(common), Lookup(held)
        for batch in batches:
            for block in blocks(batch["text"], BLOCK):
                found = block.words(lower=True)
                hashes = np.append(found.hashes, np.full(block.rows, END))
                text_of = np.append(found.text_of(), np.arange(block.rows))
                place = table.find(hashes)
                rare = place < 0
                logs = np.where(rare, 0, common_logs[place]) if len(common) else np.zeros(len(hashes))
                grams, bounds = byte_grams(block)
                place = known.find(grams)
                missed = np.flatnonzero(place < 0)
                gram_logs = held_logs[place] if len(held) else np.zeros(len(grams))
                gram_logs[missed] = 0
                sums = np.concatenate([[0], np.cumsum(gram_logs)])
                row = batch["row"].slice(block.first, block.rows)
                rows = row.to_numpy()
                n = found.counts + 1
                yield pa.RecordBatch.from_arrays(
                    [row, batch["doc_id"].slice(block.first, block.rows), pa.array(np.full(block.rows, TEXT, np.int32)),
                     pa.array(mix(rows.astype(np.uint64)).view(np.int64)),
                     pa.array(np.ones(block.rows, np.int64)), pa.array(n, pa.int64()),
                     pa.array(np.bincount(text_of[~rare], minlength=block.rows), pa.int64()),
                     pa.array(np.bincount(text_of, logs, minlength=block.rows) - n * unit),
                     pa.array(np.diff(sums[bounds]))], names=names)
                gram_text = np.searchsorted(bounds, missed, side="right") - 1
                for kind, keys, texts in ((WORD, hashes[rare], text_of[rare]), (BYTES, grams[missed], gram_text)):
                    order, first = grouped(mix(keys + mix(texts.astype(np.uint64))))
                    one, size = order[first], len(first)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[texts[one]]), pa.nulls(size, batch["doc_id"].type),
                         pa.array(np.full(size, kind, np.int32)), pa.array(keys[one].view(np.int64)),
                         pa.array(np.diff(np.append(first, len(order))), pa.int64()), pa.nulls(size, pa.int64()),
                         pa.nulls(size, pa.int64()), pa.nulls(size, pa.float64()), pa.nulls(size, pa.float64())], names=names)

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    parts = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, f"row long, doc_id {id_kind}, kind int, key long, times long, n_tokens long, n_known long, "
               "base_score double, score double"), "document-parts")
    values = (words.where(~frequent).select(F.lit(WORD).alias("kind"), "key", F.log10(F.col("count") + 1).alias("value"))
              .union(sequence_scores(sequences, parts.where(F.col("kind") == BYTES)).select(F.lit(BYTES), "key", "value")))
    looked_up = lambda kind, value: F.when((F.col("kind") == kind) & F.col("value").isNotNull(), F.col("times") * value)
    total_of = lambda own, *other: F.sum(F.coalesce(own, *other, F.lit(0))).alias(own)
    return (parts.join(values, ["kind", "key"], "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), total_of("n_tokens"), total_of("n_known", looked_up(WORD, F.lit(1))),
                 total_of("base_score", looked_up(WORD, F.col("value"))), total_of("score", looked_up(BYTES, F.col("value"))))
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def document_likelihood(spark, tables: str) -> DataFrame:
    """Both log10 probabilities of every document; a seventh (``held_out``) is never learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scores = score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
