"""Whitening against numpy's eigenvectors."""

import numpy as np
import pytest

from ledgerkit.llm import whitening
from ledgerkit.llm.symmetric_eigen import leading_eigen

SCHEMA = "id bigint, vector array<bigint>, row string, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else int(x) for x in v], "x", "y") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("matrix", [
    np.eye(12) * 3, np.diag(np.arange(9.0)), np.ones((7, 7)), np.array([[4.0]]), np.kron(np.eye(5), [[2.0, 1], [1, 2]]), 1e-200 * np.eye(4)],
    ids=["equal", "diagonal", "rank one", "one", "pairs", "tiny"])
def test_eigenvectors_of_special_matrices(matrix):
    values, vectors = leading_eigen(matrix, 6)
    scale = np.abs(matrix).max()
    assert np.allclose(values / scale, np.linalg.eigvalsh(matrix)[::-1][:6] / scale, atol=1e-14)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(vectors @ matrix / scale, values[:, None] * vectors / scale, atol=1e-13)


def test_components(spark):
    """Far from zero, with copies that must not count, and rows that take no part."""
    rng = np.random.default_rng(5)
    own = (rng.standard_normal((300, 7)) * [90, 70, 50, 30, 20, 9, 5]).astype(int) + 10**9
    vectors = [*own, *[own[0]] * 200, None, [], [None] * 7]
    df = table(spark, vectors)
    model = whitening.fit(df, 4)
    distinct = np.unique(own, axis=0)
    centred = (distinct - 10**9) - (distinct - 10**9).mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, axes = values[::-1], axes[:, ::-1]
    assert model.n == len(distinct) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)
    rows = {r.id: r for r in whitening.project(df, model).collect()}
    assert sorted(rows) == [*range(500)]
    total = distinct.sum(axis=0).tolist()
    for i in (0, 7, 299, 450):
        want = (vectors[i] - 10**9 - (distinct - 10**9).mean(axis=0)) @ axes[:, :4] / np.sqrt(values[:4])
        assert np.allclose(np.abs(rows[i].whitened), np.abs(want), atol=1e-8)
        assert rows[i].deviation == sum((model.n * int(x) - s) ** 2 for x, s in zip(vectors[i], total))


def test_vectors_that_do_not_vary(spark):
    assert whitening.fit(table(spark, [[1, 2], [1, 2], None])) is None
    assert whitening.fit(table(spark, [[1, 2]]).limit(0)) is None
    flat = whitening.fit(table(spark, [[i, 2 * i, 5] for i in range(9)]))
    assert len(flat.components) == 1 and flat.identity_error < 1e-9
    with pytest.raises(ValueError):
        whitening.fit(table(spark, [[1, 2], [1, 2, 3]]))
