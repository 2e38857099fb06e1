"""Rule statistics against a plain Python count, and the forest on documents made up for the test."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from learnmart.llm.quality import (COUNTS, fit_quality_model, keep_good, quality_verdicts,
                                   rule_statistics)
from learnmart.llm.text import blocks

ODD = ["", None, "\n\n", "a", "a a a a", "x y z\nx y z\n x y z", "é # ü*\tb\r\nb", "one two three one two three",
       "a b\na b\na b\n\n", "word " * 3000, "|<>|", "tail\n"]


def count_plainly(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    found = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if found[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated)]


@pytest.mark.parametrize("size", [1, 40, 1 << 20])
def test_counts_match_a_plain_count(size):
    found = [list(row) for block in blocks(pa.array(ODD), size)
             for row in zip(*[rule_statistics(block)[c].tolist() for c in COUNTS], strict=True)]
    assert found == [count_plainly(text) for text in ODD]


def prose(rng, capitals=False):
    words = ["".join(rng.choice(list("aeiourstln"), rng.integers(2, 8))) for _ in range(rng.integers(60, 200))]
    text = " ".join(words) + "."
    return text.upper().replace(" ", "!! ") if capitals else text.capitalize()


def test_forest_keeps_clean_and_rejects_odd_documents(spark):
    rng = np.random.default_rng(1)
    rows = [(i, prose(rng, capitals=i % 10 == 0), "x") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(0, 1200, 2)] + [(None, 1), (4, None)],
                                   "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    verdicts = {r.doc_id: r.kept for r in quality_verdicts(docs, model).collect()}
    unseen = range(1, 1200, 2)
    assert sum(verdicts[i] for i in unseen) >= 0.99 * len(unseen)
    assert not any(verdicts[i] for i in range(0, 1200, 10))
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, k in verdicts.items() if k}


def test_every_label_counts(spark):
    rng = np.random.default_rng(2)
    ids = [r.id for r in spark.range(31_200).orderBy(F.xxhash64("id").desc()).limit(1200).collect()]
    odd = set(ids[::10])
    docs = spark.createDataFrame([(i, prose(rng, capitals=i in odd)) for i in ids], "doc_id long, text string")
    labels = spark.range(31_200).select(F.col("id").alias("doc_id"), (~F.col("id").isin(odd)).cast("int").alias("quality"))
    verdicts = {r.doc_id: r.kept for r in quality_verdicts(docs, fit_quality_model(docs, labels)).collect()}
    assert not any(verdicts[i] for i in odd)
    assert sum(verdicts.values()) >= 0.99 * (len(ids) - len(odd))


def test_texts_are_not_shuffled_to_their_labels(spark, monkeypatch):
    rng = np.random.default_rng(3)
    docs = spark.createDataFrame([(i, prose(rng)) for i in range(100)], "doc_id long, text string")
    labels = spark.range(100).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    plans = []
    to_pandas = DataFrame.toPandas
    monkeypatch.setattr(DataFrame, "toPandas", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or to_pandas(df))
    fit_quality_model(docs, labels)
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    lines = next(plan for plan in plans if "Join" in plan).splitlines()
    scoring = next(i for i, line in enumerate(lines) if "MapInArrow" in line)
    below = itertools.takewhile(lambda line: depth(line) > depth(lines[scoring]), lines[scoring + 1:])
    assert not any("Join" in line for line in below)


def test_empty_tables_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b " * 30), (2, " ".join(map(str, range(80))))],
                                 "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(docs, none)
    assert {(r.doc_id, r.kept) for r in quality_verdicts(docs, model).collect()} == {(1, False), (None, False), (2, True)}
    empty = docs.limit(0)
    assert quality_verdicts(empty, fit_quality_model(empty, none)).count() == 0
