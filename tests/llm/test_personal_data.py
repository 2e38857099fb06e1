"""Rules against their patterns, the tagger's mathematics, and finds in text. All personal data is made up for the test."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from learnmart.llm import personal_data as P
from learnmart.llm.tagger import Tagger, best_labels, crf_loss

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def card(rng):
    body = [rng.randrange(10) for _ in range(15)]
    return "".join(map(str, body + [next(d for d in range(10) if P.passes_luhn([*body, d]))]))


def item(rng, kind):
    return {"email": lambda: f"{rng.choice(['ann', 'bo.li', 'x'])}{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
            "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), "card": lambda: card(rng),
            "phone": lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"}[kind]()


def by_pattern(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((P.KINDS.index(kind), *m.span()))
    return found


def test_rules_equal_their_patterns():
    rng = random.Random(4)
    parts = ["@", "a", "b.c", ".", " ", "-", "+1", "12", "300", "1.2.3.4", "(", "é", "\n", "0255", "@x.y"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) if rng.random() < 0.8 else item(rng, rng.choice(P.KINDS)) for _ in range(rng.randrange(14)))
        assert P.rule_spans(text) == by_pattern(text), text


@pytest.mark.parametrize("part,end", [("1", ""), ("a", "@"), ("1.", ""), ("@", ""), ("+1 ", "")])
def test_long_runs_end_in_time(part, end):
    P.rule_spans(part * 200_000 + end)


def test_loss_and_best_labels_by_trying_all():
    rng = np.random.default_rng(1)
    scores, moves, labels = rng.normal(size=(2, 4, 3)), rng.normal(size=(3, 3)), rng.integers(3, size=(2, 4))
    value = lambda row, path: sum(scores[row, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
    paths = list(itertools.product(range(3), repeat=4))
    expected = np.mean([np.log(sum(np.exp(value(r, p)) for p in paths)) - value(r, labels[r]) for r in range(2)])
    assert crf_loss(scores, moves, labels)[0] == pytest.approx(expected)
    assert best_labels(scores, moves).tolist() == [list(max(paths, key=lambda p, r=r: value(r, p))) for r in range(2)]


def test_slopes_by_small_steps():
    rng = np.random.default_rng(2)
    tagger, chars, labels = Tagger(3, states=4), rng.integers(5, size=(3, 6)), rng.integers(3, size=(3, 6))
    _, slopes = tagger.slopes(chars, labels)
    for name, weights in tagger.weights.items():
        for place in [np.unravel_index(i, weights.shape) for i in np.argsort(-np.abs(slopes[name]).ravel())[:5]]:
            losses = []
            for step in (1e-5, -2e-5):
                weights[place] += step
                losses.append(tagger.slopes(chars, labels)[0])
            weights[place] += 1e-5
            assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slopes[name][place], rel=1e-4, abs=1e-7)


def made_up_text(rng, kinds):
    word = lambda: "".join(rng.choice("etaoinshrdl") for _ in range(rng.randrange(2, 9)))
    words = lambda: " ".join(word() for _ in range(rng.randrange(3, 25)))
    return " ".join([words(), *(item(rng, k) for k in kinds), words()])


def test_tagger_parts_neighbours_that_the_rules_miss(spark):
    rng = random.Random(8)
    learn = [made_up_text(rng, [rng.choice(P.KINDS)]) for _ in range(700)] + [f"version {i}.0 of {made_up_text(rng, [])}" for i in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(learn)], "doc_id long, text string")
    tagger = P.fit_tagger(*P.labelled_windows(docs))
    pairs = [made_up_text(rng, rng.choice([("card", "card"), ("phone", "card")])) for _ in range(100)]
    plain = ["", None, "no numbers", "a 12 " * 30_000, made_up_text(rng, ["email"])]
    rows = [(i, t, "x") for i, t in enumerate(pairs + plain)]
    got = {r.doc_id: r.spans for r in P.personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"), tagger).collect()}
    missed = sum(not any(s.by_rule for s in got[i]) for i in range(100))
    added = [s for i in range(100) for s in got[i] if not s.by_rule]
    assert missed > 80 and len(added) > 100
    assert [len(got[100 + i]) for i in range(5)] == [0, 0, 0, 0, 1]
    for i, text in enumerate(pairs):
        spans = sorted((s.start, s.end) for s in got[i] if s.kind != "ip")
        assert all(P.is_valid(P.KINDS.index(s.kind), text[s.start:s.end]) for s in got[i])
        assert not any(s.end > t.start and s.start < t.end for s in got[i] for t in got[i] if s.by_rule and not t.by_rule)
        assert spans == sorted(set(spans))


def test_query_columns_and_digests(spark, tmp_path):
    rng = random.Random(9)
    texts = [made_up_text(rng, [rng.choice(P.KINDS)]) for _ in range(30)] + [None, ""]
    spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, doc_id long").write.parquet(str(tmp_path / "documents.parquet"))
    got = P.document_personal_data(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    for r in got.collect():
        base = by_pattern(texts[r.doc_id] or "")
        listed = ",".join(f"{P.KINDS[k]}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in base) for kind in range(4)]
