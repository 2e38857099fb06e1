"""Near-duplicate groups and components against brute force, on texts made up for the test."""

import re
from itertools import combinations

import numpy as np
import pytest

from learnmart.llm import ngram_join
from learnmart.llm.graph import components
from learnmart.llm.ngram_join import choose_prefix, family_links, near_duplicates


def roots(nodes, links):
    up = {n: n for n in nodes}

    def root(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        up[b] = a
    return {n: root(n) for n in nodes}


def sets_of(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_matches_brute_force(spark, size, percent):
    rng = np.random.default_rng(percent)
    words = [f"w{i}" for i in range(60)]
    rows = [(900, None), (901, ""), (902, "a b"), (903, "A  b"), (None, "a b"), (904, "x"), (904, "y " * 50)]
    for family in range(12):
        base = rng.choice(words, rng.integers(8, 160)).tolist()
        for _ in range(rng.integers(1, 14)):
            copy = list(base)
            for _ in range(rng.integers(0, 1 + len(base) // 18)):
                copy[rng.integers(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
            if rng.random() < 0.3:
                base = copy  # chains: the first and the last are no longer alike
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long").repartition(4)
    sets = [(d, sets_of(t, size)) for d, t in rows if d is not None]
    links = [(a, b) for (a, x), (b, y) in combinations(sets, 2) if x and y and 100 * len(x & y) >= percent * len(x | y)]
    root = roots({d for d, _ in sets}, links)
    expected = sorted((d if d is not None else -1, len(sets_of(t, size)), root.get(d, -1)) for d, t in rows)
    found = near_duplicates(docs, size, percent).collect()
    assert len(set(root.values())) < len(root) - 20
    assert sorted((r[0] if r[0] is not None else -1, r[1], r[2] if r[2] is not None else -1) for r in found) == expected


def test_components_of_chains_and_stars(spark):
    links = [*[(i, i + 1) for i in range(100, 140)], *[(7, i) for i in range(200, 260)], (5, 7), (300, 300), (301, 302), (302, 301)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == roots({n for link in links for n in link}, links)


def test_costly_prefixes_ask_for_more_matches():
    assert choose_prefix(np.ones(100), 90) == (11, 1)
    length, matches = choose_prefix(np.full(100, 500.0), 90)
    assert matches > 1 and length == 10 + matches


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_family_is_linked_by_as_few_links_as_it_needs():
    rng = np.random.default_rng(2)
    base, family = set(range(100)), []
    for i in range(60):  # half of them differ from each other too much, though all come from one text
        gone = rng.choice(100, 2 if i % 2 else 9, replace=False).tolist()
        family.append(base - set(gone) | {1000 * i + 200 + g for g in gone})
    differences = [np.array(sorted(own ^ family[0]), dtype=np.uint64) for own in family]
    links = family_links(differences, np.array([len(own) for own in family]), 90)
    expected = [(i, j) for i, j in combinations(range(60), 2) if 100 * len(family[i] & family[j]) >= 90 * len(family[i] | family[j])]
    assert roots(range(60), links) == roots(range(60), expected)
    assert len(links) < 60 < len(expected)


@pytest.mark.parametrize("family", [5, 10_000])
def test_near_misses_of_one_text_are_not_compared_one_by_one(spark, monkeypatch, family):
    monkeypatch.setattr(ngram_join, "FAMILY", family)
    compared = []
    similar = ngram_join._similar
    monkeypatch.setattr(ngram_join, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(f"new{i}" if n % 27 == i % 27 else w for n, w in enumerate(words)) for i in range(40)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90).collect()
    assert {r.component_id for r in found} == set(range(40))  # made up so that every two of them just miss the limit
    assert family == 5 or compared == [0]
