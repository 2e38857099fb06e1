"""Token pieces against the tokenizer itself, and the packing's promises, on made-up texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from learnmart.llm.packing import best_fit, pack, token_pieces
from learnmart.llm.text import blocks
from learnmart.llm.tokens import WordTokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER, TABLE = Tokenizer.from_file(VOCABULARY), WordTokens(VOCABULARY)
ODD = ["", "Don't STOP!! 42 café café", "ΣΣ İx <|endoftext|>y", "a\x01b \x01", "x y z\x85 \x1c",
       "\U0001f600‍\U0001f525 ́ ́a", "\n \t", "word\x00word ﻿"]


def same_ids(texts):
    ids, bounds = (np.concatenate(x) if len(x) > 1 else x[0] for x in zip(*[TABLE.texts(b) for b in blocks(pa.array(texts), 1 << 30)]))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids, repr(text)


def test_ids_match_the_tokenizer():
    same_ids(ODD)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1))
def test_ids_match_on_any_text(texts):
    same_ids(texts)


def test_pieces_are_packed_whole_and_gapless(spark):
    rng = np.random.default_rng(2)
    texts = [*ODD, None, *[" ".join(["word"] * n) for n in rng.integers(1, 120, 400)]]
    docs = spark.createDataFrame([(i if i % 50 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = token_pieces(docs, VOCABULARY, capacity=64)
    expected = []
    for row in docs.collect():
        ids = [*TOKENIZER.encode(row.text or "", add_special_tokens=False).ids, 0]
        expected += [(row.doc_id or -1, k, s, len(ids[s:s + 64]), zlib.crc32(np.array(ids[s:s + 64], "<u4").tobytes()))
                     for k, s in enumerate(range(0, len(ids), 64))]
    for group_items in (40, 50_000):
        found = pack(pieces, 64, group_items).collect()
        assert sorted((r[0] or -1, *r[1:5]) for r in found) == sorted(expected)
        by_sequence = defaultdict(list)
        for r in found:
            by_sequence[r.sequence_id].append((r.offset, r.length))
        for places in by_sequence.values():
            places.sort()
            assert [o for o, _ in places] == np.cumsum([0, *[n for _, n in places]])[:-1].tolist()
            assert sum(n for _, n in places) <= 64
        assert len(by_sequence) <= 1.03 * sum(r.length for r in found) / 64 + 1


def test_pieces_that_never_pair_and_no_pieces(spark):
    docs = spark.createDataFrame([(i, "word " * 39) for i in range(90)], "doc_id long, text string")
    assert pack(token_pieces(docs, VOCABULARY, 64), 64, 20).select("sequence_id").distinct().count() == 90
    assert pack(token_pieces(docs.limit(0), VOCABULARY, 64), 64).count() == 0


def test_best_fit_prefers_the_fullest_bin():
    assert best_fit(np.array([6, 5, 4, 5]), 10).tolist() == [0, 1, 0, 1]


def test_many_small_groups_pack_as_tightly_as_one(spark):
    rng = np.random.default_rng(6)
    lengths = [*rng.integers(1, 64, 3000), *[40] * 500]
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    small, large = (pack(pieces, 64, group).select("sequence_id").distinct().count() for group in (250, 50_000))
    assert large <= small <= 1.02 * large, (small, large)
