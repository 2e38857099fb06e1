"""Collocations against a brute-force count, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnmart.llm import phrases


def brute_force(rows, least, best):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: c for p, c in counts.items() if len(p) > 2 and c >= least}
    out = {}
    for (lang, *words), a in frequent.items():
        around = [q for q in frequent if q[0] == lang and len(q) > len(words) + 1 and any(
            list(q[i:i + len(words)]) == words for i in range(1, len(q) - len(words) + 1))]
        if any(100 * frequent[q] >= 100 * a for q in around):
            continue
        parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words), l, r))
    return [(lang, rank, phrase, -a, l, r, totals[lang], -score) for lang, found in sorted(out.items())
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found, key=lambda x: (*x[:2], x[2].encode()))[:best], 1)]


def made_up_rows(seed):
    random.seed(seed)
    words = ["the", "New", "york", "éa", "city", "of", "x"]
    text = lambda n: "".join(random.choice(words) + random.choice([" ", " ", " ", "\t ", ", ", "\n", "! "]) for _ in range(n))
    rows = [(text(random.randrange(60)), random.choice(["en", "en", "fr", None])) for _ in range(150)]
    # A passage that one text alone holds often, which a sample is likely to miss.
    return rows + [("", "en"), (None, "en"), ("a rare chain of words. " * 30, "en"), ("...", "de"), (text(20_000), "fr"), ("one", "und")] * 2


@pytest.mark.parametrize("seed,share", [(1, 0.3), (2, 0.001)])
def test_matches_brute_force(spark, seed, share):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, phrase string").repartition(5)
    got = phrases.collocations(docs, least=12, best=40, sample_share=share)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 12, 40)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 123_456_789_012, 98_765_432_109_876, 123_456_789_013, 223_456_789_017
    row = spark.range(1).select(*[F.lit(v).cast("long").alias(k) for k, v in (("a", a), ("n", n), ("l", l), ("r", r))])
    assert row.select(F.expr(phrases.EXACT_SCORE)).first()[0] == 1000 * a * n // (l * r)
