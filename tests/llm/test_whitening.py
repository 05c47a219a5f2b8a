"""Whitened embeddings against numpy's eigenvectors."""

import numpy as np
import pytest

from tripyard.llm.whitening import embedding_components, fit_whitening, identity_error, orthogonal_columns, pivoted_cholesky, usable_vectors, whitened_vectors


@pytest.mark.parametrize("width, rank", [(1, 1), (2, 2), (7, 7), (8, 3), (33, 33)])
def test_factor_and_rotations_give_eigenvalues(width, rank):
    rng = np.random.default_rng(width)
    base = rng.normal(size=(width, rank)) * 10.0 ** rng.integers(-3, 3, rank)
    matrix = base @ base.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (width, rank)
    assert np.allclose(factor @ factor.T, matrix, rtol=1e-12, atol=1e-12 * matrix.max())
    values = np.sort((orthogonal_columns(factor) ** 2).sum(axis=0))[::-1]
    assert np.allclose(values, np.linalg.svd(base, compute_uv=False) ** 2, rtol=1e-9)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_whitened_embeddings_match_numpy_on_odd_rows(spark, scratch):
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) / 4
    vectors = dict(enumerate(plain.astype(np.float32).astype(float).tolist()))
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12), (1004, []), (1005, [1.0]), (7, vectors[7])]
    table = spark.createDataFrame([(i, v, 0.5) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, whitened double")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    got = embedding_components(spark, scratch).collect()

    ids = [*range(500), 7]
    x = np.floor(1024 * np.array([vectors[i] for i in ids])).astype(np.int64) + 100000
    n, sums = len(x), x.sum(axis=0)
    away = x - sums / n
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    places = away @ axes / np.sqrt(values)
    assert len(got) == 8 * n
    signs = {}
    for r in got:
        row, k = r.vec_id, r.component - 1
        assert r.n == n and r.deviation == int(((n * x[row] - sums) ** 2).sum())
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        sign = signs.setdefault(k, np.sign(r.whitened * places[row, k]))
        assert r.whitened == pytest.approx(sign * places[row, k], abs=1e-7)


def test_tables_without_spread_or_rows(spark):
    schema = "vec_id long, vector array<double>"
    for rows, parts in (([], 0), ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 0), ([(1, [1.0, 2.0]), (2, [3.0, 2.0])], 1)):
        vectors = usable_vectors(spark.createDataFrame(rows, schema))
        fitted = fit_whitening(vectors, 8)
        assert len(fitted.variances) == parts
        placed = whitened_vectors(vectors, fitted)
        assert [len(r.whitened) for r in placed.collect()] == [parts] * len(rows)
        assert identity_error(placed, parts, fitted.rows) < 1e-12
