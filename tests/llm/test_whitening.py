"""Whitened vectors against numpy.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from trifold.llm.whitening import on_grid, whiten

SCHEMA = "vec_id long, embedding array<float>, index int, vector string, part int"


def table(spark, vectors):
    df = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors], SCHEMA)
    return df.withColumn("x", on_grid(df.embedding))


def test_rows_equal_a_direct_solution(spark):
    draw = np.random.default_rng(3)
    values = draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))
    values[7] = values[8]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [1.0]), (904, [float('nan')] * 6), (905, [float('-inf')] * 6)]
    vectors = [(i % 290, [float(c) for c in v]) for i, v in enumerate(values)]
    found = whiten(table(spark, vectors + odd).repartition(5), 4)
    x = np.floor(64 * values.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    white = np.abs(centred @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4]))
    want = sorted((i, int(((n * r - sums) ** 2).sum()), *w) for (i, _), r, w in zip(vectors, x, white))
    got = sorted((r.vec_id, r.deviation, *np.abs(r.whitened)) for r in found.rows.collect())
    assert found.n == n and [g[:2] for g in got] == [w[:2] for w in want]
    assert np.allclose([g[2:] for g in got], [w[2:] for w in want], atol=1e-8)
    assert np.allclose(found.explained, variances[::-1][:4] / variances.sum())
    assert found.identity_error < 1e-9


def test_vectors_that_span_few_dimensions_or_none(spark):
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(10)]
    found = whiten(table(spark, line))
    assert len(found.explained) == 1 and found.identity_error < 1e-9
    same = whiten(table(spark, [(i, [1.0, 2.0]) for i in range(5)]))
    assert same.explained == [] and same.rows.count() == 0
    none = whiten(table(spark, []))
    assert none.n == 0 and none.rows.columns == ["vec_id", "deviation", "whitened"] and none.rows.count() == 0


def test_huge_coordinates_end_at_the_edge_of_the_grid(spark):
    found = whiten(table(spark, [(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.0, 2.0])]))
    assert {r.vec_id: r.deviation for r in found.rows.collect()} == {1: None, 2: None, 3: 192**2}
