"""Held-out accuracy and edge cases of the toxicity score, on texts made up for the test."""

import numpy as np
import pyarrow as pa

from learnmart.llm.text import blocks
from learnmart.llm.toxicity import BITS, fit, fit_toxicity_model, marked_grams, toxicity_scores


def made_up_text(rng, toxic):
    words = ["".join(rng.choice(list("aeiourstln"), rng.integers(2, 8))) for _ in range(rng.integers(5, 400))]
    if toxic:
        words[rng.integers(len(words))] = rng.choice(["Grumblewort", "snarkfiend"])
    return " ".join(words)


def test_held_out_accuracy(spark):
    rng = np.random.default_rng(3)
    rows = [(i, made_up_text(rng, i % 8 == 0)) for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS toxic")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(1600) if i % 3] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity_scores(docs, fit_toxicity_model(docs, labels)).collect()}
    unseen = range(0, 1600, 3)
    assert np.mean([found[i].predicted == (i % 8 == 0) for i in unseen]) > 0.98
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())


def test_odd_texts_and_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "ab"), (2, "word " * 5000)], "doc_id long, text string")
    clean = spark.createDataFrame([(2, 0)], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity_scores(docs, fit_toxicity_model(docs, clean)).collect()] == [0] * 4
    assert toxicity_scores(docs.limit(0), fit_toxicity_model(docs.limit(0), clean.limit(0))).count() == 0


def test_grams_stay_within_their_text():
    joined, apart = ["abcd", "efgh"], ["abcd"]
    pick = lambda texts: {s for b in blocks(pa.array(texts)) for r, s in zip(*marked_grams(b)) if r == 0}
    assert pick(joined) == pick(apart) and len(pick(apart)) == 3
    assert pick(["ABcd"]) == pick(apart)
    assert max(pick(apart)) < 1 << BITS


def test_accented_letters_count_as_one_character():
    slots = lambda text: {s for b in blocks(pa.array([text])) for s in marked_grams(b)[1].tolist()}
    assert len(slots("éàü")) == 1 and slots("ÉÀÜ") == slots("éàü") != slots("eau")
    assert len(slots("日本語x")) == len(slots("abcd")) == 3


def test_evidence_is_the_log_count_ratio():
    # One n-gram in 4 of 5 toxic rows and 1 of 10 clean ones, another in 2 and 10.
    toxic = np.arange(15) < 5
    rows = np.array([0, 1, 2, 3, 9, 0, 1, *range(5, 15)])
    slots = np.array([7] * 5 + [3] * 12)
    ratio = {7: np.log(5 / 7) - np.log(2 / 12), 3: np.log(3 / 7) - np.log(11 / 12)}
    # After one step from zero every weight has moved equally far, so the values show the ratios.
    model = fit(rows, slots, toxic, steps=1, penalty=0)
    values = dict(zip(model.slots.tolist(), model.values.tolist()))
    assert np.isclose(values[7] / values[3], ratio[7] / ratio[3], rtol=1e-3)
