"""Whitening against NumPy's eigenvectors, and its solver on matrices that are hard for one."""

from __future__ import annotations

import numpy as np
import pytest

from trialscope.llm import whitening
from trialscope.llm.singular import leading_directions

NAN, INF = float("nan"), float("inf")


def _matrices():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 40):
        yield f"random {size}", rng.normal(size=(size, size))
    yield "equal values", np.eye(30)
    yield "pairs of nearly equal values", np.diag(np.abs(np.arange(21) - 10.0)) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1) + 20 * np.eye(21)
    yield "values over 15 orders", rng.normal(size=(30, 30)) * 10.0 ** -np.arange(0, 15, 0.5)
    yield "three directions", rng.normal(size=(20, 3)) @ rng.normal(size=(3, 20))
    yield "one direction", np.ones((6, 6))


@pytest.mark.parametrize("name,matrix", list(_matrices()))
def test_leading_directions(name, matrix):
    values, vectors = leading_directions(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False)[: len(values)] ** 2
    np.testing.assert_allclose(values, expected, rtol=1e-11)
    assert np.abs(matrix.T @ matrix @ vectors - vectors * values).max() <= 1e-12 * expected[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10


def test_nothing_varies():
    assert len(leading_directions(np.zeros((3, 3)), 2)[0]) == 0


def test_whitening_agrees_with_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)) * [9, 7, 5, 3, 1, 1, 1, 1]
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(np.vstack([vectors, vectors[:200], vectors[:1].repeat(500, 0)]))]
    odd = [None, [], [None] * 8, [NAN] + [0.0] * 7, [INF] + [0.0] * 7, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(-1 - i, v, None) for i, v in enumerate(odd)], "vec_id long, v array<double>, steps string")
    model = whitening.fit(frame.repartition(5), "v", components=3)
    found = whitening.whiten(frame, model, "v").orderBy("vec_id").toPandas()
    steps = np.floor(np.array([v for _, v, _ in rows]) * 256).astype(int)
    distinct = np.unique(steps, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (steps - distinct.mean(0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    whitened = np.array(found["whitened"].tolist())
    np.testing.assert_allclose(whitened, expected * np.sign((whitened * expected).sum(0)), atol=1e-9)
    assert model.n == len(distinct) == 300 and found["steps"].eq("kept").all()
    assert found["deviation"].tolist() == np.square(300 * steps - distinct.sum(0)).sum(1).tolist()
    np.testing.assert_allclose(model.variances / model.total_variance, values[:-4:-1] / values.sum())
    assert model.identity_error < 1e-9


def test_few_and_huge_vectors(spark):
    frame = lambda rows: spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    assert whitening.fit(frame([None])) is None
    assert whitening.whiten(frame([None, [1.0]]), None).count() == 0
    alone = whitening.whiten(frame([[1.0, 2.0]] * 3), whitening.fit(frame([[1.0, 2.0]] * 3))).collect()
    assert [(r["whitened"], r["deviation"]) for r in alone] == [([], 0)] * 3
    far = frame([[3.0e13], [-3.0e13]])
    assert [r["deviation"] for r in whitening.whiten(far, whitening.fit(far)).collect()] == [None, None]
