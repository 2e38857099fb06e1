"""Removal of nearly repeated lines against brute force, on texts made up for the test."""

import re

import numpy as np
import pyarrow as pa
import pytest

from learnmart.llm.lines import _WORDS, Lines, _similar_lines, remove_repeated_lines
from learnmart.llm.postings import sealed
from learnmart.llm.text import blocks


def remove_plainly(rows, percent):
    seen, out = [], {}
    for doc, key, text in sorted((r for r in rows if r[0] is not None)):
        kept = []
        for line in (text or "").split("\n"):
            own = set(re.findall(r"[^\x20\x09-\x0D]+", line.lower()))
            if not own or not any(100 * len(own & x) >= percent * len(own | x) for x in seen):
                kept.append(line)
            if own:
                seen.append(own)
        out[key] = None if text is None else "\n".join(kept)
    return out | {key: text for doc, key, text in rows if doc is None}


@pytest.mark.parametrize("percent", [80, 90])
def test_matches_brute_force(spark, percent, tmp_path):
    rng = np.random.default_rng(percent)
    words = [f"w{i}" for i in range(40)]
    bases = [rng.choice(words, rng.integers(1, 70)).tolist() for _ in range(25)]

    def line():
        copy = list(bases[rng.integers(len(bases))])
        for _ in range(rng.integers(0, 1 + len(copy) // 12)):
            copy[rng.integers(len(copy))] = rng.choice(words)
        return " ".join(copy)

    texts = [None, "", "\n\n", "A b\na B\n", "same\n" * 30, *["\n".join(line() for _ in range(rng.integers(1, 6))) for _ in range(80)]]
    ids = rng.permutation(len(texts)).tolist()
    rows = [(i if i % 20 else None, k, t) for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
    spark.createDataFrame([(*r, 5) for r in rows], "doc_id int, key int, text string, row int").repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    found = remove_repeated_lines(docs, percent)
    assert found.columns == [*docs.columns, "n_lines_removed"]
    expected = remove_plainly(rows, percent)
    got = {r.key: r for r in found.collect()}
    assert {k: r.text for k, r in got.items()} == expected
    assert sum(r.n_lines_removed for r in got.values()) > 50


def test_one_other_word_in_ten_is_a_repetition(spark, tmp_path):
    lines = ["a b c d e f g h i j", "a b c d e f g h i other", "a b c d e f g h new other"]
    spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    found = remove_repeated_lines(spark.read.parquet(str(tmp_path / "docs")))
    assert {r.doc_id: r.n_lines_removed for r in found.collect()} == {0: 0, 1: 1, 2: 1}


def met_lines(texts):
    """Rows of the texts, of one line each, that go on to a comparison of all words."""
    lines = Lines(next(blocks(pa.array(texts))), np.ones(1 << 19, dtype=np.int64))
    owner, place = lines.prefixes(np.arange(len(texts)), 80)
    at = lines.cuts[owner] + place
    marks, more = lines.marks()
    columns = {"hash": lines.tokens[at], "set": lines.key[owner], "before": np.where(place > 0, lines.tokens[at - 1], 0),
               "marks": marks[owner], "more": more[owner], "n": lines.n[owner], "place": place, "row": owner, "number": owner * 0}
    entries = sealed(at * 0, {name: columns[name].astype(kind) for name, kind in _WORDS.items()})
    return set(_similar_lines(pa.Table.from_batches([entries]), 80)["row"].to_pylist())


@pytest.mark.parametrize("size", [40, 64, 150])
def test_only_lines_that_may_be_similar_are_compared_by_all_words(size):
    line = [f"w{i}" for i in range(size)]
    near, far = " ".join([*line, "new"]), " ".join([*line[:size // 4], *(f"v{i}" for i in range(size))])
    line = " ".join(line)
    assert met_lines([line, line, line]) == set()  # equal sets are found without their texts
    assert met_lines([line, far]) == set()
    assert met_lines([line, line, near, far]) == {0, 1, 2}


def test_no_documents(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_column_of_the_result_is_replaced_and_long_texts_are_whole(spark, tmp_path):
    line = " ".join(f"w{i}" for i in range(60_000))
    rows = [(1, line, "x", 7), (2, f"own words\n{line} more", None, None), (3, None, "y", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, places string, n_lines_removed int").write.parquet(str(tmp_path / "docs"))
    found = remove_repeated_lines(spark.read.parquet(str(tmp_path / "docs")))
    assert found.columns == ["doc_id", "text", "places", "n_lines_removed"]
    assert sorted(map(tuple, found.collect())) == [(1, line, "x", 0), (2, "own words", None, 1), (3, None, "y", 0)]
