"""Whitened components against numpy."""

import numpy as np
import pytest

from shelfrank.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, row int, x string"


def test_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2500, 12)) @ rng.normal(size=(12, 12)) + 3
    vectors[:900] = vectors[0]
    odd = [(-1, None), (-2, []), (-3, [float("nan")] * 12), (-4, [1.0] * 11 + [None]), (-5, [float("inf")] * 12), (-6, [1.0] * 7)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    docs = spark.createDataFrame([(*row, 5, "x") for row in rows], SCHEMA).repartition(7)
    found = whitening.whiten(docs).toPandas()

    x = np.floor(1024 * vectors).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    variance, directions = variance[::-1][:8], directions[:, ::-1][:, :8]
    assert len(found) == n * 8 and set(found.n) == {n}
    deviation = found[found.component == 1].set_index("vec_id").deviation
    assert [int(deviation[i]) for i in range(n)] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    white = found.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    expected = centred @ directions / np.sqrt(variance)
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-8)
    explained = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, variance / np.trace(centred.T @ centred / n))
    assert found.identity_error.max() < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_nothing_to_whiten(spark, rows):
    docs = spark.createDataFrame([(*row, 5, "x") for row in rows], SCHEMA)
    found = whitening.whiten(docs)
    assert found.count() == 0 and found.columns[:2] == ["vec_id", "component"]


def test_components_without_variance_are_left_out(spark):
    docs = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], 5, "x") for i in range(50)] * 2, SCHEMA)
    found = whitening.whiten(docs)
    assert found.count() == 100 and {r.component for r in found.collect()} == {1}
