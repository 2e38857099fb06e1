"""Removal of passages that an earlier document holds too, found by doubling repeated windows.

First come windows of half the wanted length, and of these only the one with the smallest hash in
each full-length window: equal passages pick equal ones. Where such a half window turns up in several
documents, and only there, the windows around it are extended to twice the length and compared
again. Text without candidates takes no further part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.postings import hash_ranges, packed, range_of, unpacked
from learnmart.llm.rows import numbered
from learnmart.llm.text import WIDE_BLOCK_BYTES, Words, blocks, grouped, ranges

WINDOW = 13
ROW_BITS = 12  # answers travel back in groups of 4096 rows

_POSTINGS = "part long, hash array<long>, doc array<long>, row array<long>, place array<int>"


def _half_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where full windows start, the run each belongs to and the hash its run has picked.

    Neighbouring windows that pick the same half window form a run.
    """
    half = (window + 1) // 2
    at, hashes = words.windows(half)
    least = np.full(len(words.hashes) + window, np.iinfo(np.uint64).max, dtype=np.uint64)
    least[at] = hashes
    span, wanted = 1, window - half + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    starts, _ = words.windows(window)
    picked, text = least[starts], words.text_of()[starts]
    new = np.concatenate([[len(starts) > 0], (picked[1:] != picked[:-1]) | (text[1:] != text[:-1])])
    return starts, np.cumsum(new) - 1, picked[new]


def _post(parts: int, hashes, doc, row, place, known, reference) -> pa.RecordBatch:
    """Postings: ``known`` ones carry hash 0, ``reference`` ones are seen by others only."""
    hashes = np.where(known, np.uint64(0), hashes)
    part = np.where(known, row % parts, range_of(hashes, parts))
    return packed(part, {"hash": hashes.view(np.int64), "doc": doc, "row": row,
                         "place": np.where(reference, -1, place).astype(np.int32)})


def _extremes(order: np.ndarray, first: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest document of each posting's hash."""
    sizes, out = np.diff(np.append(first, len(order))), []
    for pick in (np.minimum, np.maximum):
        value = np.empty_like(doc)
        value[order] = np.repeat(pick.reduceat(doc[order], first), sizes) if len(first) else 0
        out.append(value)
    return out[0], out[1]


def _answer(repeated_later: bool):
    """Group function: the places of each row whose hash another (or an earlier) document has."""

    def answer(group: pa.Table) -> pa.Table:
        hashes, doc, row, place = unpacked(group, "hash", "doc", "row", "place")
        low, high = _extremes(*grouped(hashes.view(np.uint64)), doc)
        hit = ((hashes == 0) | ((doc > low) if repeated_later else (low != high))) & (place >= 0)
        row, place = row[hit], place[hit]
        return pa.Table.from_batches([packed(row >> ROW_BITS, {"row": row, "place": place})])

    return answer


def _by_row(group: pa.Table) -> pa.Table:
    """Group function: the answers for a range of rows, one row each."""
    row, place = unpacked(group, "row", "place")
    return pa.Table.from_batches([packed(row, {"places": place})]).rename_columns(["row", "places"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document without the words of passages that a document with a smaller id holds.

    A word goes if some ``window`` consecutive words around it also stand in a document with a
    smaller ``doc_id``; all are judged on the input. Returns ``doc_id``, ``text`` (the kept words,
    joined by single spaces), ``n_words`` and ``n_removed``, a row for each input row.

    A NULL text has no words. Rows without an id lose nothing and cause no removal; rows with the
    same id cause none among themselves. ``docs`` is read several times and has to come from stored
    files.
    """
    parts = hash_ranges(docs)
    rows = numbered(docs, F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))

    def ids(batch, block):
        part = batch.slice(block.first, block.rows)
        return part["doc_id"].fill_null(0).to_numpy(), part["row"].to_numpy(), part["doc_id"].is_null().to_numpy(zero_copy_only=False)

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], WIDE_BLOCK_BYTES):
                doc_of, row_of, nameless = ids(batch, block)
                words = block.words()
                starts, run, picked = _half_windows(words, window)
                text = words.text_of()[starts[np.searchsorted(run, np.arange(len(picked)))]]
                place = np.arange(len(picked)) - np.searchsorted(text, text)
                use = ~nameless[text]
                picked, text, place = picked[use], text[use], place[use]
                order, first = grouped(picked)
                low, high = _extremes(order, first, doc_of[text])
                known = low != high
                sample = order[first]
                sample = sample[known[sample]]  # stands for its group elsewhere
                both = np.concatenate([np.arange(len(picked)), sample])
                extra = np.arange(len(both)) >= len(picked)
                yield _post(parts, picked[both], np.where(extra, low[both], doc_of[text[both]]), row_of[text[both]],
                            place[both], known[both] & ~extra, extra)

    def second_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], WIDE_BLOCK_BYTES):
                doc_of, row_of, nameless = ids(batch, block)
                words = block.words()
                starts, run, picked = _half_windows(words, window)
                run_text = words.text_of()[starts[np.searchsorted(run, np.arange(len(picked)))]]
                first_run = np.searchsorted(run_text, np.arange(block.rows))
                lists = batch["places"].slice(block.first, block.rows)
                repeated = np.zeros(len(picked), dtype=bool)
                counts = lists.value_lengths().fill_null(0).to_numpy()
                repeated[np.repeat(first_run, counts) + lists.flatten().to_numpy()] = True
                starts = starts[repeated[run]]
                _, hashes = words.windows(window)
                hashes = hashes[repeated[run]]
                text = words.text_of()[starts]
                low, _ = _extremes(*grouped(hashes), doc_of[text])
                yield _post(parts, hashes, doc_of[text], row_of[text], starts - words.bounds[text],
                            doc_of[text] > low, np.zeros(len(text), dtype=bool))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                words = block.words()
                lists = batch["places"].slice(block.first, block.rows)
                counts = lists.value_lengths().fill_null(0).to_numpy()
                at = np.repeat(words.bounds[:-1], counts) + lists.flatten().to_numpy()
                edges = np.bincount(at, minlength=len(words.hashes) + window + 1) - np.bincount(
                    at + window, minlength=len(words.hashes) + window + 1)
                kept = np.cumsum(edges)[:len(words.hashes)] == 0
                sizes = np.where(kept, words.ends - words.starts + 1, 0)
                data = np.append(block.data, np.uint8(32))[ranges(words.starts[kept], sizes[kept])]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                data[ends[1:][kept] - 1] = 32
                bounds, raw = ends[words.bounds], data.tobytes()
                removed = words.counts - np.bincount(words.text_of()[kept], minlength=block.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, block.rows),
                     pa.array([raw[a:max(a, b - 1)].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string()),
                     pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64())],
                    names=["doc_id", "text", "n_words", "n_removed"])

    found = None
    for level, later in ((first_level, False), (second_level, True)):
        source = rows if found is None else rows.join(found, "row", "left")
        found = (source.mapInArrow(level, _POSTINGS).groupBy("part")
                 .applyInArrow(_answer(later), "part long, row array<long>, place array<int>")
                 .groupBy("part").applyInArrow(_by_row, "row long, places array<int>"))
    return rows.join(found, "row", "left").mapInArrow(
        remove, "doc_id long, text string, n_words long, n_removed long")


def unrepeated_documents(spark, tables: str) -> DataFrame:
    """Every document's word count, how many words it loses, and a digest of what it keeps."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
