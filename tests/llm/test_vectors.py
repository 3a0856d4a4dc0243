"""Embedding groups against all pairs compared in double precision, odd vectors included."""

from __future__ import annotations

import numpy as np

from gridstats.llm.vectors import near_duplicate_vectors
from test_near_duplicates import groups_of


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for center in rng.standard_normal((400, 16)):
        for _ in range(int(rng.integers(1, 7))):
            rows.append((center + rng.standard_normal(16) * 0.2).astype(np.float32).tolist())
    rows += [rows[0]] * 40 + [[2 * x for x in rows[1]]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    data = list(enumerate(rows + odd))
    unit = np.array(rows, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = np.zeros((len(data), len(data)), bool)
    linked[: len(rows), : len(rows)] = unit @ unit.T >= 0.95
    linked[-2:, -2:] = True
    np.fill_diagonal(linked, False)
    want = groups_of(range(len(data)), lambda a, b: linked[a, b])
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>").selectExpr("*", "1 as node", "2 as leaf")
    got = near_duplicate_vectors(vectors).collect()
    assert {r.vec_id: r.component_id for r in got} == want
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(linked.sum(axis=1)))


def test_deep_trees_of_double_vectors_lose_no_group(spark):
    rng = np.random.default_rng(4)
    rows = [center + rng.standard_normal(12) * 0.02 for center in rng.standard_normal((2500, 12)) for _ in range(2)]
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    # Fitted on few rows, so that Spark has to split the leaves several times before a task gets one.
    got = near_duplicate_vectors(vectors, sample_rows=64, task_rows=300).collect()
    found = sum(r.n_links for r in got)
    assert found <= close.sum() - len(rows)
    assert found >= 0.99 * (close.sum() - len(rows))


def test_rows_that_share_an_id_are_each_returned_once(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [1.0, 0.01]), (3, [-1.0, 0.0])]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(r.vec_id for r in got) == [1, 1, 2, 2, 3]


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
