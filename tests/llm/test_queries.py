"""The training-text queries and the pipeline over whole tables, whose texts are made up for the test."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from learnmart.llm import language_model, lines, ngram_join, packing, quality, substrings, toxicity, warc

COPY, LEAK, SHORT, LONG = 200, 201, 202, 203
ITEM = "which river runs past the oldest mill in the valley and how long has its wheel been turning there"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(2, 9))) for _ in range(1500)]
    line = lambda n: " ".join(rng.choice(words, n))
    found = {i: "\n".join(line(rng.integers(12, 25)) for _ in range(6)) for i in range(120)}
    found |= {i: "\n".join([line(3) + " ###"] * 30) for i in range(120, 160)}  # one line over and over
    found |= {i: f"{found[i]}\nyou vile rotten fool {line(3)}" for i in range(0, 40, 2)}
    return found | {COPY: found[7], LEAK: f"{line(60)}\n{ITEM}\n{line(60)}", SHORT: "Too short", LONG: line(60_000), 204: "", 205: None}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "made-up", len(t or ""), 3) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines_removed int") \
        .repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 120), int(i < 40 and i % 2 == 0)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://made-up.example/{i}", t) for i, t in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def by_id(found, columns, name="doc_id"):
    assert found.columns[:len(columns)] == columns
    rows = found.collect()
    assert len({r[name] for r in rows}) == len(rows)
    return {r[name]: r for r in rows}


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_repeated_passages(spark, tables, texts):
    found = by_id(substrings.unrepeated_documents(spark, tables), ["doc_id", "n_words", "n_removed", "kept_sha256"])
    assert found.keys() == texts.keys()
    seen = set()
    for i in sorted(texts):
        words = (texts[i] or "").split()
        windows = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i][1:4] == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
        seen.update(windows)
    assert found[COPY].n_removed == found[COPY].n_words > 0


def test_near_duplicates_and_lines(spark, tables, texts):
    found = by_id(ngram_join.near_duplicate_documents(spark, tables), ["doc_id", "n_shingles", "component_id"])
    assert found.keys() == texts.keys() and found[COPY].component_id == 7 and found[LONG].component_id == LONG
    removed = by_id(lines.documents_without_repeated_lines(spark, tables), ["doc_id", "text", "n_lines_removed"])
    assert removed[COPY].n_lines_removed == 6 and removed[120].n_lines_removed == 29 and removed[LONG].text == texts[LONG]


def test_scores_and_folds(spark, tables, texts):
    toxic = by_id(toxicity.document_toxicity(spark, tables), ["doc_id", "held_out", "score", "predicted"])
    assert toxic.keys() == texts.keys()
    assert all(r.held_out == (fold(i, 3) == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for i, r in toxic.items())
    likely = by_id(language_model.document_likelihood(spark, tables),
                   ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    tokens = {i: len((t or "").split()) + 1 for i, t in texts.items()}
    assert {i: r.n_tokens for i, r in likely.items()} == tokens
    assert {r.train_tokens for r in likely.values()} == {sum(n for i, n in tokens.items() if fold(i, 7) != 2)}
    assert all(r.held_out == (fold(i, 7) == 2) for i, r in likely.items())


def test_quality_and_archives(spark, tables, texts):
    found = by_id(quality.document_quality(spark, tables), ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                            "n_repeat_words", "base_failed", "kept"])
    assert found[120].n_dup_lines == 29 and found[120].base_failed and found[SHORT].base_failed and not found[205].kept
    pages = by_id(warc.archived_pages(spark, tables), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], "page_id")
    assert {i: r.payload_digest for i, r in pages.items()} == {i: hashlib.sha1((t or "").encode()).hexdigest() for i, t in texts.items()}
    copies = len(texts[7]) >= 1000
    assert (pages[7].record_type, pages[7].refers_to) == (("revisit", COPY) if copies else ("response", None))


def test_pipeline(spark, tables, texts):
    found = corpus_pipeline.run(spark, tables)
    packed = packing.packed_documents(spark, tables)
    assert found.columns == packed.columns
    kept = {r.doc_id for r in found.select("doc_id").distinct().collect()}
    assert not kept & {LEAK, SHORT, 204, 205, *range(120, 160)}
    assert len(kept & set(range(120))) > 100
    assert packed.select("doc_id").distinct().count() == len(texts)
