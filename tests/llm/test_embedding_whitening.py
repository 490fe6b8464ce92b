"""Whitened embeddings against plain Python and numpy. All vectors are made up."""

import math
import random

import numpy as np
import pytest

from tessera.llm import embedding_whitening as ew


def made_vectors(count, width, seed=1, spread=0.3):
    draw = random.Random(seed)
    return [[draw.gauss(0.1 * k, spread / (k + 1)) for k in range(width)] for _ in range(count)]


def table(spark, vectors):
    return spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, own long").repartition(3)


def test_popcounts_equal_products():
    rows = np.random.default_rng(2).integers(0, 3000, (1000, 7))
    assert (ew.cross_products(rows) == rows.T @ rows).all()
    large = np.array([[1 << 41, 3], [5, 0]], dtype=np.int64)
    assert ew.cross_products(large).tolist() == [[(1 << 82) + 25, 3 << 41], [3 << 41, 9]]


def test_whitening_equals_numpy(spark):
    good = made_vectors(500, 10)
    odd = [None, [None] * 10, [math.nan] * 10, [math.inf, *[0.0] * 9]]
    found = {r.vec_id: r for r in ew.whiten(table(spark, good + odd)).collect()}
    assert sorted(found) == list(range(500))
    x = np.floor(1024 * np.array(good, dtype=np.float32).astype(np.float64)) + 100000
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    cov = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(cov)
    want = ((x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1]))[:, :8]
    got = np.array([found[i].whitened for i in range(n)])
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-7)
    assert np.allclose(found[0].explained, values[::-1][:8] / values.sum())
    assert np.allclose(got.T @ got / n, np.eye(8), atol=1e-9) and found[0].identity_error < 1e-9
    for i in (0, 7, 499):
        assert int(found[i].deviation) == sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums)) and found[i].n == n


def test_odd_tables_have_defined_results(spark):
    assert ew.whiten(table(spark, [])).count() == 0
    assert ew.whiten(table(spark, [None, []])).count() == 0
    same = ew.whiten(table(spark, [[0.5, 0.25]] * 3)).collect()
    assert [(r.whitened, r.deviation) for r in same] == [([None, None], 0)] * 3
    # the shorter vector counts as [1, 0]
    short = {r.vec_id: r for r in ew.whiten(table(spark, [[1.0], [1.0, 1.0]])).collect()}
    assert short[0].deviation == 1024**2 and short[0].whitened[0] == pytest.approx(-short[1].whitened[0])
    assert short[0].whitened[1] is None
    clash = table(spark, made_vectors(20, 3)).withColumnRenamed("own", "N").withColumnRenamed("vec_id", "own")
    assert ew.whiten(clash).columns == ["own", "whitened", "n", "deviation", "explained", "identity_error"]
    huge = ew.whiten(table(spark, [[1e30, 0.0], [0.0, 0.0], [0.0, 1.0]])).collect()
    assert len(huge) == 3 and abs(huge[0].whitened[0]) < 2
