"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A text is the set of its lower-cased sequences of 3 to 6 characters. Each sequence is scaled by how much
more often toxic training texts hold it than clean ones, and a logistic regression over the scaled
features gives the score. The regression learns on a bounded sample of labelled rows; scoring
streams over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.llm.text import Block, blocks, mix, ragged

LENGTHS = (3, 4, 5, 6)
BITS = 20
THRESHOLD = 0.7

_STEP = np.uint64(0x9E3779B97F4A7C15)
_CONTINUES = (np.arange(256) >= 0x80) & (np.arange(256) < 0xC0)


def lower_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes as numbers, lower-cased up to U+00FF, and where each starts."""
    starts = np.flatnonzero(~_CONTINUES[data])
    sizes = np.diff(np.append(starts, len(data)))
    value = data[starts].astype(np.uint64)
    for k in range(1, 4):
        more = sizes > k
        value[more] = (value[more] << np.uint64(8)) | data[starts[more] + k]
    capital = ((value >= 65) & (value < 91)) | ((value >= 0xC380) & (value < 0xC39F) & (value != 0xC397))
    value[capital] += np.uint64(32)
    return value, starts


def marked_grams(block: Block, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as (row in the block, slot), sorted by row and slot.

    Sequences are hashed to 2**BITS slots; with ``wanted``, a table over the slots, only marked
    ones are returned. No sequence crosses from one text into the next.
    """
    values, starts = lower_characters(block.data)
    bounds = np.searchsorted(starts, block.bounds)
    grams, found = values, []
    for n in range(2, max(LENGTHS) + 1):
        grams = grams[:-1] * _STEP + values[n - 1:]
        if n in LENGTHS:
            slots = mix(grams + np.uint64(n)) >> np.uint64(64 - BITS)
            at = np.arange(len(slots)) if wanted is None else np.flatnonzero(wanted[slots])
            row = np.searchsorted(bounds, at, side="right") - 1
            whole = at + n <= bounds[row + 1]
            found.append((row[whole].astype(np.int64) << BITS) | slots[at[whole]].astype(np.int64))
    keys = np.sort(np.concatenate(found))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys >> BITS, keys & ((1 << BITS) - 1)


class ToxicityModel:
    """Logistic regression on n-gram presence scaled by naive Bayes log-count ratios."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.slots = np.flatnonzero(weights).astype(np.int32)
        self.values, self.bias = weights[self.slots].astype(np.float32), bias

    def score(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros(1 << BITS, dtype=np.float32)
        weights[self.slots] = self.values
        wanted = weights != 0
        out = [np.zeros(0)]
        for block in blocks(texts):
            row, slot = marked_grams(block, wanted)
            total = np.bincount(row, weights[slot], minlength=block.rows) + self.bias
            out.append(1 / (1 + np.exp(-np.clip(total, -50, 50))))
        return np.concatenate(out)


def fit(rows: np.ndarray, slots: np.ndarray, toxic: np.ndarray, features: int = 5_000,
        steps: int = 300, penalty: float = 1e-3) -> ToxicityModel:
    """Learn from (row, slot) pairs and the rows' labels.

    Only the ``features`` slots with the strongest evidence (log-count ratio times the square root
    of their count) take part. Both classes weigh the same.
    """
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(1 << BITS), -5.0 if n_clean else 5.0)
    in_toxic = np.bincount(slots[toxic[rows]], minlength=1 << BITS)
    in_clean = np.bincount(slots[~toxic[rows]], minlength=1 << BITS)
    ratio = np.log((in_toxic + 1) / (n_toxic + 2)) - np.log((in_clean + 1) / (n_clean + 2))
    strength = np.abs(ratio) * np.sqrt(in_toxic + in_clean)
    strength[in_toxic + in_clean < 3] = 0
    chosen = np.sort(np.argsort(-strength, kind="stable")[:features])
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(len(chosen))
    used = place[slots] >= 0
    rows, columns = rows[used], place[slots[used]]
    scale = ratio[chosen]
    share = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean)
    weights, bias = np.zeros(len(chosen)), 0.0
    moment, speed = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        total = np.bincount(rows, (weights * scale)[columns], minlength=len(toxic)) + bias
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - toxic) * share
        slope = np.append(np.bincount(columns, error[rows], minlength=len(chosen)) * scale
                          + penalty * weights, error.sum())
        moment = 0.9 * moment + 0.1 * slope
        speed = 0.999 * speed + 0.001 * slope**2
        move = 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    table = np.zeros(1 << BITS)
    table[chosen] = weights * scale
    return ToxicityModel(table, float(bias))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text; false for NULL ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 1_500) -> ToxicityModel:
    """Learn from at most ``per_class`` toxic and as many clean labelled documents.

    They are chosen by a hash of the id from all of ``labels`` (toxic 0 or 1). A document labelled
    twice counts as toxic if any label says so; NULL labels and ids are ignored. With labels of one
    kind only, every text gets that class.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")))
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for kind in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .select("text", "toxic"))

    def collect_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                row, slot = marked_grams(block)
                cuts = np.searchsorted(row, np.arange(block.rows + 1))
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(block.first, block.rows),
                                                  ragged(slot, cuts, pa.int32())], names=["toxic", "slots"])

    found = rows.mapInArrow(collect_grams, "toxic int, slots array<int>").toArrow().combine_chunks()
    toxic = found["toxic"].to_numpy() > 0
    lists = found["slots"].combine_chunks() if len(toxic) else pa.array([], pa.list_(pa.int32()))
    sizes = np.diff(lists.offsets.to_numpy())
    return fit(np.repeat(np.arange(len(toxic), dtype=np.int32), sizes), lists.flatten().to_numpy(), toxic)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on).

    A NULL or empty text has no n-grams and gets the model's bias alone.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score, pa.float64()), pa.array(score >= THRESHOLD, pa.bool_()).cast(pa.int32())],
                names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the labels (``held_out``) is never learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return toxicity_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
