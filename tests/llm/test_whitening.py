"""Whitening against numpy and exact arithmetic, on vectors made up for the test."""

import math
from fractions import Fraction

import numpy as np
import pytest

from learnmart.llm.whitening import fit_whitening, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, n string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def made_up_vectors(scale):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * scale + 3 * scale).astype(np.float32).tolist()
    odd = [None, [1.0, None, *[0.0] * 4], [math.nan] * 6, [math.inf, *[0.0] * 5], [1.0, 2.0], []]
    return rows + rows[:40] + [rows[7]] * 100 + odd


@pytest.mark.parametrize("scale", [1.0, 1e-2, 1e7])
def test_matches_exact_statistics(spark, scale):
    vectors = made_up_vectors(scale)
    usable = {i: tuple(math.floor(256 * c) for c in v) for i, v in enumerate(vectors)
              if v is not None and len(v) == 6 and all(c is not None and math.isfinite(c) for c in v)}
    fit = sorted(set(usable.values()))
    n, sums = len(fit), [sum(x) for x in zip(*fit)]
    centred = [[Fraction(n * a - s, n) for a, s in zip(x, sums)] for x in fit]
    spread = np.array([[float(sum(x[i] * x[j] for x in centred) / n) for j in range(6)] for i in range(6)])
    variances, axes = np.linalg.eigh(spread)
    got = whitened_vectors(frame(spark, vectors)).collect()
    assert len(got) == 4 * len(usable) and {r.n for r in got} == {n}
    for r in got:
        x, k = usable[r.vec_id], -r.component
        deviation = sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert r.deviation == (deviation if deviation < 2**63 else None)
        expected = np.array([a - s / n for a, s in zip(x, sums)]) @ axes[:, k] / np.sqrt(variances[k])
        assert abs(r.whitened) == pytest.approx(abs(expected), rel=1e-6, abs=1e-6)
        assert r.explained == pytest.approx(variances[k] / variances.sum(), rel=1e-9) and r.identity_error < 1e-8


def test_same_sign_for_all_rows(spark):
    vectors = made_up_vectors(1.0)
    model = fit_whitening(frame(spark, vectors))
    got = {(r.vec_id, r.component): r.whitened for r in whitened_vectors(frame(spark, vectors)).collect()}
    white = model.project(np.floor(256 * np.array(vectors[:300], dtype=np.float64)).astype(np.int64))
    for k in range(4):
        signs = {np.sign(white[i, k]) * np.sign(got[i, k + 1]) for i in range(300)}
        assert len(signs) == 1


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3, [[]]])
def test_nothing_to_whiten(spark, vectors):
    assert whitened_vectors(frame(spark, vectors)).collect() == []


def test_flat_directions_have_no_component(spark):
    got = whitened_vectors(frame(spark, [[float(i), 2.0, -float(i)] for i in range(9)])).collect()
    assert {r.component for r in got} == {1} and len(got) == 9
