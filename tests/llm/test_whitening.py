"""Whitened embeddings against an eigendecomposition with exact sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from driftwood.llm.whitening import fit_whitenings, identity_error, whiten

INTEGER_ROWS = "vec_id bigint, embedding array<bigint>, whitened int"


def exact_covariance(x: np.ndarray) -> np.ndarray:
    n = len(x)
    deviations = (n * x - x.sum(axis=0)).astype(object)
    return (deviations.T @ deviations).astype(float) / float(n) ** 3


def test_components_equal_eigenvectors(spark):
    rnd = np.random.default_rng(7)
    spread = 10.0 ** np.linspace(4, 0.5, 12)
    x = np.floor((rnd.normal(size=(700, 12)) * spread) @ np.linalg.qr(rnd.normal(size=(12, 12)))[0]).astype(np.int64) + 10**8
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(x.tolist())], INTEGER_ROWS).repartition(40)
    fitted = fit_whitenings(rows)[12]
    assert (fitted.n, fitted.sums) == (700, x.sum(axis=0).tolist())
    values, vectors = np.linalg.eigh(exact_covariance(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert np.allclose(fitted.variances, values, rtol=1e-6)
    assert np.allclose(np.abs((fitted.components * vectors).sum(axis=0)), 1, atol=1e-9)
    assert np.allclose(fitted.explained(8), values[:8] / values.sum(), rtol=1e-6)
    assert identity_error(rows, fitted, 12) < 1e-9
    found = whiten(rows, fitted, 8)
    assert found.columns == ["vec_id", "embedding", "whitened"]
    got = np.array([r.whitened for r in found.orderBy("vec_id").collect()])
    want = (x - x.mean(axis=0)) @ vectors[:, :8] / np.sqrt(values[:8])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-5)


def test_dimensions_that_do_not_vary(spark):
    rnd = np.random.default_rng(8)
    x = rnd.normal(size=(300, 6))
    x[:, 3] = x[:, 0] + x[:, 1]
    x[:, 4] = 2.5
    x[:, 5] = 0
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")
    fitted = fit_whitenings(rows)[6]
    assert (fitted.variances > 0).tolist() == [True] * 3 + [False] * 3
    assert np.allclose(fitted.variances[:3], np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:3])
    assert identity_error(rows, fitted, 6) < 1e-9
    assert {tuple(v is None for v in r.whitened) for r in whiten(rows, fitted, 5).collect()} == {(False, False, False, True, True)}


def test_odd_vectors(spark):
    vectors = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [3.0], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)] + [(None, [3.0, 2.0])], "vec_id bigint, embedding array<float>")
    fitted = fit_whitenings(rows)
    assert {length: f.n for length, f in fitted.items()} == {1: 1, 2: 4}
    assert [r.whitened for r in whiten(rows, fitted[1], 8).collect()] == [[None]]
    assert {(r.vec_id, round(abs(r.whitened[0]), 9), r.whitened[1]) for r in whiten(rows, fitted[2], 8).collect()} == {
        (6, 1.0, None), (7, 1.0, None), (8, 1.0, None), (None, 1.0, None),
    }
    assert fit_whitenings(rows.where(F.lit(False))) == {}
