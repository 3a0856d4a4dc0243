"""Refined eigenvectors against exact residuals, whitened vectors against a plain double-precision version."""

from __future__ import annotations

import numpy as np

from gridstats.llm.whitening import refined_eigenvectors, whiten


def residual(matrix):
    values, vectors = refined_eigenvectors(matrix)
    exact = matrix.astype(np.longdouble)
    assert (np.diff(values) <= 1e-15 * abs(values[0])).all()
    skew = np.abs(vectors.T @ vectors - np.eye(len(matrix))).max()
    return float(max(skew, np.abs(exact @ vectors - vectors * values).max() / max(np.abs(exact).max(), 1e-300)))


def test_refinement_reaches_double_precision():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.standard_normal((24, 24)))[0]
    spread = np.linspace(1, 9, 24)
    clustered = np.r_[np.full(8, 5.0), 5 + 1e-9 * np.arange(8), 5 + 1e-5 * np.arange(8)]
    for values in (spread, clustered, np.r_[np.zeros(20), 1, 2, 3, 4], np.ones(24)):
        matrix = turn @ np.diag(values) @ turn.T
        assert residual((matrix + matrix.T) / 2) < 1e-15
    assert residual(np.zeros((3, 3))) == 0


def test_matches_plain_whitening(spark):
    rng = np.random.default_rng(5)
    rows = (rng.standard_normal((700, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = np.r_[rows, rows[:50]]
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    data = [(i, r) for i, r in enumerate([*rows.tolist(), *odd])]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>").selectExpr("*", "1 as n", "2 as whitened")
    white, explained, identity_error = whiten(table, components=4)
    got = {r.vec_id: r for r in white.collect()}
    assert sorted(got) == list(range(len(rows)))

    x = np.floor(64 * rows.astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    have = np.array([got[i].whitened for i in range(n)])
    assert np.abs(have * np.sign((have * want).sum(axis=0)) - want).max() < 1e-8
    assert [got[i].deviation for i in range(n)] == ((n * x - sums)**2).sum(axis=1).tolist()
    assert np.allclose(explained, (values / values.sum())[::-1][:4], rtol=1e-12)
    assert identity_error < 1e-12 and np.abs(np.cov(have.T, bias=True) - np.eye(4)).max() < 1e-12


def test_tables_without_vectors_or_variance(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whiten(empty)[0].collect() == []
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in whiten(same)[0].collect()] == [(1, 2, 0, [])] * 2
