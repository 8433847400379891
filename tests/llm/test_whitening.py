"""Whitening against NumPy on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kairos.llm.feast import count_above, greatest_eigenpairs
from kairos.llm.whitening import FixedPoint, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, whitened string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", None) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("offset", [0, 100_000])
def test_components_match_a_direct_decomposition(spark, offset):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 12)) * np.geomspace(1, 0.05, 12) + rng.standard_normal(12)).astype(np.float32)
    docs = table(spark, vectors.tolist() + [vectors[0].tolist()]).repartition(5)
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(int) + offset
    n, z = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(z.T @ z / n)
    want = (z @ axes / np.sqrt(values))[:, ::-1][:, :8]
    got = np.zeros((n, 8))
    for r in whiten(docs, fit_whitening(docs, form=FixedPoint(1024, offset))).collect():
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r.vec_id], x.sum(0), strict=True))
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(got.T @ got / n, np.eye(8), atol=1e-9)  # each component has the same sign in all rows


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [3.0, 1.0], [2.0, 2.0], [1.0, 2.0]]
    odd = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [1e38, 0.0], [1.0], [1.0, 2.0, 3.0]]
    docs = table(spark, good + odd)
    found = whiten(docs, fit_whitening(docs)).collect()
    assert {r.vec_id for r in found} == {0, 1, 2, 3} and len(found) == 8 and {r.n for r in found} == {4}
    same = table(spark, [[1.0, 2.0]] * 3)
    assert whiten(same, fit_whitening(same)).count() == 0  # no direction has any variance
    line = table(spark, [[float(i), 2.0 * i] for i in range(5)])
    assert {r.component for r in whiten(line, fit_whitening(line)).collect()} == {1}
    none = table(spark, [])
    assert fit_whitening(none) is None and whiten(none, None).count() == 0


def test_sums_beyond_a_long_stay_exact(spark):
    docs = table(spark, [[2.0**50, 1.0], [2.0**50, 2.0], [-(2.0**49), 5.0]])
    model = fit_whitening(docs)
    assert model.sums == (1024 * (2**51 - 2**49), 8192)
    assert {r.deviation for r in whiten(docs, model).collect()} == {None}


def test_eigenpairs_of_awkward_matrices():
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((300, 40))
    cases = [np.cov(noise.T), np.cov((noise * np.geomspace(1000, 0.01, 40)).T), np.cov((noise * np.r_[1e4, np.ones(39)]).T)]
    cases += [np.cov(rng.standard_normal((5, 40)).T), 3 * np.eye(20), np.diag([1.0] * 10 + [5.0]), np.array([[2.0]])]
    for v in cases:
        values, vectors = greatest_eigenpairs(v, 8)
        want = np.linalg.eigvalsh(v)[::-1][:8]
        assert np.allclose(values, want[want > 1e-9], rtol=1e-12, atol=0) and len(values) == (want > 1e-9).sum()
        assert np.allclose(v @ vectors, vectors * values, atol=1e-12 * want[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert greatest_eigenpairs(np.zeros((3, 3)), 8)[0].size == 0


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(5)
    for turn in range(100):
        v = rng.standard_normal((7, 7))
        v += v.T
        if turn % 2:
            np.fill_diagonal(v, 0)
        shift = float(rng.standard_normal()) if turn % 3 else 0.0
        assert count_above(v, shift) == (np.linalg.eigvalsh(v) > shift).sum()
