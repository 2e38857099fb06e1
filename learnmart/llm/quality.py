"""Quality rules: an isolation forest over rule statistics rejects anomalous documents.

Each document is described by the statistics that hand-written quality rules use (word length,
symbols, repeated lines and words, capitals, ...). Random trees split a sample of these statistics
at random values; a document that ends up alone after few splits is unlike the others. Labelled
documents decide how short a mean path has to be for a rejection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.text import Block, blocks, grouped, mix

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# What the forest sees. Repetition and length have fixed rules of their own, see ``fails_base_rules``.
RATES = ["chars_per_word", "symbols_per_word", "capital_share", "punctuation_share", "marked_word_share"]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STEPS = 1 << 16  # how finely the limit of the forest's score is set


def _marks(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_SYMBOLS = _marks(b"#*$%&|<>")
_CAPITALS = _marks(bytes(range(65, 91)))
_SMALL = _marks(bytes(range(97, 123)))
_PUNCTUATION = _marks(b"!\"'(),-./:;?@[]_{}~#*$%&|<>=+^`\\")
_LETTERS_OR_DIGITS = _CAPITALS | _SMALL | _marks(b"0123456789") | _marks(bytes(range(128, 256)))
_CHARACTER_STARTS = ~_marks(bytes([*range(0x80, 0xC0), 0x20, *range(0x09, 0x0E)]))


def rule_statistics(block: Block) -> dict[str, np.ndarray]:
    """The counts and rates of every text in a block.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` the words inside three-word windows found twice or more in it.
    """
    words = block.words()
    n = words.counts
    text_of = words.text_of()

    starts, ends, lines = block.lines()
    line_text = np.repeat(np.arange(block.rows), np.diff(lines))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    line_hash = mix(block.hash_spans(starts[filled], ends[filled]) + mix(line_text[filled].astype(np.uint64)))
    order, first = grouped(line_hash)
    later = np.ones(len(order), dtype=bool)
    later[first] = False
    dup_lines = np.bincount(line_text[filled][order[later]], minlength=block.rows)

    at, windows = words.windows(3)
    order, first = grouped(mix(windows + mix(text_of[at].astype(np.uint64))))
    often = np.repeat(np.diff(np.append(first, len(order))) > 1, np.diff(np.append(first, len(order))))
    covered = np.zeros(len(text_of) + 2, dtype=bool)
    for k in range(3):
        covered[at[order[often]] + k] = True
    repeat_words = np.bincount(text_of[covered[:len(text_of)]], minlength=block.rows)

    chars = block.count_bytes(_CHARACTER_STARTS)
    symbols = block.count_bytes(_SYMBOLS)
    capitals, small = block.count_bytes(_CAPITALS), block.count_bytes(_SMALL)
    last = block.data[words.ends - 1] if len(words.ends) else np.zeros(0, dtype=np.uint8)
    before = block.data[np.maximum(words.ends - 2, 0)] if len(words.ends) else last
    marked = ~_LETTERS_OR_DIGITS[last] & ((words.ends - words.starts == 1) | ~_LETTERS_OR_DIGITS[before])
    some = np.maximum
    return {
        "n_words": n, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words,
        "chars_per_word": chars / some(n, 1),
        "symbols_per_word": symbols / some(n, 1),
        "capital_share": capitals / some(capitals + small, 1),
        "punctuation_share": block.count_bytes(_PUNCTUATION) / some(chars, 1),
        "marked_word_share": np.bincount(text_of[marked], minlength=block.rows) / some(n, 1),
    }


class IsolationForest:
    """Trees of random splits; rows that few splits isolate get scores near 1.

    Every tree sees ``sample`` rows and halves them at most log2(sample) times. ``score`` is
    2 ** (-mean path / usual path), where the usual path is that of an average row of the sample.
    """

    def __init__(self, rows: np.ndarray, trees: int = 200, sample: int = 64, seed: int = 7):
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 1 << (self.depth + 1)
        self.column = np.full((trees, nodes), -1, dtype=np.int16)
        self.split = np.zeros((trees, nodes))
        self.path = np.zeros((trees, nodes))
        self.usual = max(self._usual_path(sample), 1e-9)
        for tree in range(trees):
            self._grow(tree, 1, rows[rng.choice(len(rows), sample, replace=False)], 0, rng)

    @staticmethod
    def _usual_path(n: int) -> float:
        """Mean depth of an unsuccessful search in a binary search tree of n rows."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n

    def _grow(self, tree: int, node: int, rows: np.ndarray, depth: int, rng) -> None:
        self.path[tree, node] = depth + self._usual_path(len(rows))
        if depth == self.depth or len(rows) < 2:
            return
        low, high = rows.min(axis=0), rows.max(axis=0)
        open_columns = np.flatnonzero(high > low)
        if not len(open_columns):
            return
        column = rng.choice(open_columns)
        at = rng.uniform(low[column], high[column])
        self.column[tree, node], self.split[tree, node] = column, at
        left = rows[:, column] <= at
        self._grow(tree, 2 * node, rows[left], depth + 1, rng)
        self._grow(tree, 2 * node + 1, rows[~left], depth + 1, rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, split, path in zip(self.column, self.split, self.path, strict=True):
            node = np.ones(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                inner = column[node] >= 0
                right = rows[every, column[node]] > split[node]
                node = np.where(inner, 2 * node + right, node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.usual)


def fails_base_rules(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or mostly three-word sequences that repeat within the text."""
    n, repeats = statistics["n_words"], statistics["n_repeat_words"]
    return (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)


class QualityModel:
    """A forest over rule statistics with the highest score that a kept document may have."""

    def __init__(self, forest: IsolationForest | None, limit: float):
        self.forest, self.limit = forest, limit

    def judge(self, block: Block) -> dict[str, np.ndarray]:
        """Statistics, ``base_failed``, ``anomaly`` (the forest's score) and ``kept``."""
        out = rule_statistics(block)
        out["base_failed"] = fails_base_rules(out)
        rows = np.column_stack([out[c] for c in RATES])
        out["anomaly"] = self.forest.score(rows) if self.forest else np.zeros(block.rows)
        out["kept"] = ~out["base_failed"] & (out["anomaly"] <= self.limit)
        return out


def _calibrate(step: np.ndarray, good: np.ndarray, bad: np.ndarray, cost: float = 20) -> float:
    """The limit that best parts labelled rows when a lost good one weighs ``cost`` bad ones.

    ``good`` and ``bad`` count the rows with scores above (``step`` - 1) / STEPS, up to ``step`` / STEPS.
    The limit lies midway between neighbouring steps that have rows. Without labels of both kinds
    nothing is rejected.
    """
    if not good.sum() or not bad.sum():
        return float("inf")
    order = np.argsort(step)
    step, good, bad = step[order], good[order], bad[order]
    lost = (good.sum() - np.cumsum(good)) / good.sum()
    caught = (bad.sum() - np.cumsum(bad)) / bad.sum()
    best = int(np.argmax(caught - cost * lost))
    following = step[best + 1] - 1 if best + 1 < len(step) else step[best]
    return float((step[best] + following) / 2 / STEPS)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_sample: int = 20_000) -> QualityModel:
    """Grow the forest on a sample of ``docs`` and set its limit from ``labels`` (quality 0 or 1).

    About ``max_sample`` documents, chosen by a hash of the id, feed the trees; all labelled documents
    set the limit. Both take only documents that pass the base rules. A document labelled twice counts
    as bad if any label says so; NULL labels and ids are ignored.
    """
    share = min(1.0, max_sample / max(docs.count(), 1))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("forest")), F.lit(1_000_000)) < F.lit(int(share * 1_000_000) + 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = rule_statistics(block)
                yield pa.RecordBatch.from_arrays([pa.array(found[c], pa.float64()) for c in RATES], names=RATES).filter(
                    pa.array(~fails_base_rules(found)))

    sample = docs.where(chosen).select("text").mapInArrow(measure, ", ".join(f"{c} double" for c in RATES)).toPandas()
    if not len(sample):
        return QualityModel(None, float("inf"))
    model = QualityModel(IsolationForest(sample.sort_values(RATES).to_numpy()), float("inf"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = model.judge(block)
                steps = np.ceil(found["anomaly"] * STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, block.rows), pa.array(steps)],
                                                 names=["doc_id", "step"]).filter(pa.array(found["kept"]))

    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
             .agg(F.min("quality").cast("int").alias("quality")))
    # Texts are scored where they lie, labelled or not: shuffling them to their labels would cost more.
    counts = (docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, step long")
              .join(known, "doc_id").groupBy("step")
              .agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")).toPandas())
    model.limit = _calibrate(*(counts[c].to_numpy(np.int64) for c in ("step", "good", "bad")))
    return model


def quality_verdicts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: its id, counts, ``base_failed``, ``kept`` and ``anomaly``.

    A NULL or empty text has no words and fails the base rules. Repeated rows get equal verdicts.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = model.judge(block)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, block.rows),
                     *[pa.array(found[c], pa.int64()) for c in COUNTS],
                     *[pa.array(found[c]) for c in ("base_failed", "kept", "anomaly")]],
                    names=["doc_id", *COUNTS, "base_failed", "kept", "anomaly"])

    counts = ", ".join(f"{c} long" for c in COUNTS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, anomaly double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the model keeps."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [model.judge(block)["kept"] for block in blocks(batch["text"])]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark, tables: str) -> DataFrame:
    """Every document's rule counts and whether the rules and the forest keep it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return quality_verdicts(docs, fit_quality_model(docs, labels))
