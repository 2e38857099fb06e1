"""Removal of repeated passages against a brute-force version, on texts made up for the test."""

import re

import numpy as np
import pytest

from learnmart.llm.substrings import remove_repeats


def remove_plainly(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (doc, _), w in zip(rows, words, strict=True):
        for i in range(len(w) - window + 1):
            if doc is not None:
                key = tuple(w[i:i + window])
                first[key] = min(first.get(key, doc), doc)
    out = []
    for (doc, _), w in zip(rows, words, strict=True):
        gone = {i + k for i in range(len(w) - window + 1) for k in range(window)
                if doc is not None and first[tuple(w[i:i + window])] < doc}
        out.append((doc if doc is not None else -1, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return sorted(out)


@pytest.mark.parametrize("window", [2, 5, 13])
def test_matches_brute_force(spark, window, tmp_path):
    rng = np.random.default_rng(window)
    shared = [" ".join(rng.choice(list("abcdefgh"), 30)) for _ in range(6)]
    rows = [(5, None), (None, shared[0]), (6, ""), (7, " \n"), (8, "a b"), (9, shared[1]), (9, shared[1]), (9, shared[0])]
    for doc in rng.permutation(150).tolist():
        own = [f"w{doc}-{k}" for k in range(rng.integers(0, 40))]
        cut = rng.integers(0, 20)
        passage = shared[rng.integers(6)].split()[cut:]
        at = rng.integers(0, len(own) + 1)
        rows.append((doc, "\t ".join([*own[:at], *passage, *own[at:]])))
    rows.append((200, " ".join(["again"] * 4000)))
    rows.append((201, " ".join(["again"] * 300)))
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, row int").repartition(5).write.parquet(str(tmp_path / "docs"))
    found = remove_repeats(spark.read.parquet(str(tmp_path / "docs")), window)
    assert sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in found.collect()) == remove_plainly(rows, window)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
