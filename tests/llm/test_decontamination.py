"""Benchmark items in documents against brute force, on texts made up for the test."""

import re

import numpy as np
import pytest

from learnmart.llm.decontamination import bucket_bits, contained_items, without_items


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    words = [f"W{i}" for i in range(300)]
    items = [(i, " ".join(rng.choice(words, rng.integers(9, 50)))) for i in range(30)] + [(50, None), (51, ""), (52, "a b"), (None, "x " * 9), (3, "c d e f g h")]
    docs = [(900, None), (901, " "), (902, "A  b"), (903, "a b c"), (None, items[0][1]), (904, items[1][1]), (904, "other words"), (905, "q c d e f g h")]
    for doc in range(200):
        text = rng.choice(words, rng.integers(1, 3000 if doc % 20 == 0 else 200)).tolist()
        if doc % 3 == 0:
            passage = items[rng.integers(30)][1].split()
            for _ in range(rng.integers(0, 3)):
                passage[rng.integers(len(passage))] = "changed"
            at = rng.integers(len(text) + 1)
            text[at:at] = passage
        docs.append((doc, "\n".join(text)))
    expected = {}
    for d, text in docs:
        for i, item in items:
            own = shingles(item)
            share = len(own & shingles(text)) / len(own) if own else 0
            if None not in (d, i) and share >= 0.8:
                expected[d, i] = max(share, expected.get((d, i), 0))
    frame = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, hash int").repartition(3)
    known = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(frame, known).collect()}
    assert found == pytest.approx(expected) and len(found) > 20
    clean = without_items(frame, known)
    assert clean.columns == frame.columns
    bad = {d for d, _ in expected}
    assert sorted(r.doc_id or -1 for r in clean.collect()) == sorted(d or -1 for d, _ in docs if d not in bad)


def test_buckets_get_finer_for_shorter_items():
    assert bucket_bits(1) > bucket_bits(8) > bucket_bits(40)


def test_plan_has_no_python_and_empty_tables_work(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    found = contained_items(docs, items)
    assert found.count() == 0
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
