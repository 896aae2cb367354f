"""Whitening against a full eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from patronage.llm.whitening import fit_whitening, identity_error, orthogonal_columns, pivoted_cholesky, whiten

NAN = float("nan")


@pytest.mark.parametrize("rank", [1, 2, 7, 12])
def test_factor_gives_the_eigenvalues(rank):
    rng = np.random.default_rng(rank)
    mixed = rng.normal(size=(12, rank)) * np.logspace(0, 4, rank)
    matrix = mixed @ mixed.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix, rtol=1e-12)
    values = np.sort((orthogonal_columns(factor) ** 2).sum(axis=0))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[-rank:], rtol=1e-8)


def test_rows_match_a_full_decomposition(spark):
    rng = np.random.default_rng(7)
    vectors = np.floor(rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) * 50) + 1e6
    vectors[100:400] = vectors[0]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [NAN] * 6, [1.0, float("inf"), 1.0, 1.0, 1.0, 1.0], [5.0, 5.0]]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)] + [(None, vectors[1].tolist(), 0)]
    table = spark.createDataFrame(rows + [(-1, v, 0) for v in odd], "vec_id long, embedding array<double>, whitened int")
    table = table.repartition(5)
    model = fit_whitening(table, components=4)
    got = {r.vec_id: r.whitened for r in whiten(table, model).collect()}
    used = np.vstack([vectors, vectors[1]])
    centred = used - used.mean(axis=0)
    values, units = np.linalg.eigh(centred.T @ centred / len(used))
    values, units = values[::-1][:4], units[:, ::-1][:, :4]
    expected = centred @ units / np.sqrt(values)
    found = np.array([got[i] for i in range(900)] + [got[None]])
    assert set(got) == {*range(900), None} and model.n == 901
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(model.variances, values) and identity_error(table, model) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])], [(1, None)]])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = fit_whitening(table)
    assert len(model.variances) == 0 and identity_error(table, model) == 0
    assert all(r.whitened == [] for r in whiten(table, model).collect())
