"""The byte trie against a plain implementation, and word scores against a plain count."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from learnmart.llm.language_model import score_documents, summed_tallies
from learnmart.llm.lookup import Lookup
from learnmart.llm.ppm import ContextTrie, byte_grams
from learnmart.llm.text import blocks

TEXTS = ["abracadabra abra", "abba", "", None, "cab Cab cab", "é à é", "x\ty\nx", "zebra abracadabra"]


def plain_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        data = b"\xff" * order + (text or "").encode() + b"\xff"
        for i in range(order, len(data)):
            for k in range(order + 1):
                trie[data[i - k:i]][data[i]] += 1
    return trie


def plain_score(trie, text, order):
    data, total = b"\xff" * order + (text or "").encode() + b"\xff", 0.0
    for i in range(order, len(data)):
        excluded = set()
        for k in range(order, -1, -1):
            left = {s: c for s, c in trie.get(data[i - k:i], {}).items() if s not in excluded}
            if data[i] in left:
                total += math.log10(left[data[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                total += math.log10(len(left) / (sum(left.values()) + len(left)))
            excluded |= set(left)
        else:
            total -= math.log10(256 - len(excluded))
    return total


@pytest.mark.parametrize("order", [1, 3, 5])
def test_trie_matches_a_plain_one(order):
    block = next(blocks(pa.array(TEXTS[:5])))
    grams, _ = byte_grams(block, order)
    levels = [np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_counts=True) for k in range(order + 1)]
    model, trie = ContextTrie(levels), plain_trie(TEXTS[:5], order)
    for block in blocks(pa.array(TEXTS), 8):
        grams, bounds = byte_grams(block, order)
        sums = np.concatenate([[0], np.cumsum(model.score(grams))])
        for row, found in enumerate(np.diff(sums[bounds])):
            assert found == pytest.approx(plain_score(trie, TEXTS[block.first + row], order))


@pytest.mark.parametrize("held", [{}, {"max_held": 6}, {"max_held": 0}])
def test_scores_match_a_plain_count(spark, held):
    docs = spark.createDataFrame([(i % 7 if i else None, t, "x") for i, t in enumerate(TEXTS * 2)],
                                 "doc_id long, text string, score string")
    training = docs.where("doc_id < 4")
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    seen = Counter(w for r in training.collect() for w in tokens(r.text))
    total = sum(seen.values())
    trie = plain_trie([r.text for r in training.collect()], 5)
    expected = sorted((r.doc_id or -1, len(tokens(r.text)), sum(w in seen for w in tokens(r.text)), total,
                       sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens(r.text)),
                       plain_score(trie, r.text, 5)) for r in docs.collect())
    found = sorted((r.doc_id or -1, *r[1:]) for r in score_documents(docs, training, **held).collect())
    assert len(found) == len(expected)
    for a, b in zip(found, expected, strict=True):
        assert a == pytest.approx(b)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab c")], "doc_id long, text string")
    row = score_documents(docs, docs.limit(0)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert row.score == pytest.approx(-5 * math.log10(256))
    assert score_documents(docs.limit(0), docs).count() == 0


def test_lookup_finds_every_key():
    keys = np.unique(np.random.default_rng(5).integers(0, 1 << 62, 50_000).astype(np.uint64))
    table = Lookup(keys)
    assert (table.find(keys) == np.arange(len(keys))).all()
    assert (table.find(keys + np.uint64(1 << 63)) == -1).all()


def test_tallies_are_summed_in_little_memory():
    rng = np.random.default_rng(3)
    tallies = [np.unique(rng.integers(0, 1 << 22, size).astype(np.uint64), return_counts=True) for size in (900_000, 1_200_000, 5)]
    expected = np.zeros(1 << 22, dtype=np.int64)
    for keys, counts in tallies:
        expected[keys.astype(np.int64)] += counts
    found, last = np.zeros(1 << 22, dtype=np.int64), -1
    tracemalloc.start()
    try:
        for keys, counts in summed_tallies(tallies):
            assert int(keys[0]) > last and (keys[1:] > keys[:-1]).all()
            found[keys.astype(np.int64)], last = counts, int(keys[-1])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found == expected).all()
    assert peak < sum(keys.nbytes + counts.nbytes for keys, counts in tallies)
