"""Whitening against exact sums and numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from rankflow.llm import whitening


def check_components(matrix):
    values, vectors = whitening.principal_components(matrix)
    scale = max(np.linalg.norm(matrix), 1e-300)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values) < 1e-12 * scale
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12 * scale)


def test_components_of_easy_and_hard_matrices():
    rng = np.random.default_rng(3)
    basis, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    for values in (
        rng.random(40), np.ones(40), np.r_[np.ones(20), np.zeros(20)], np.r_[5.0, np.zeros(39)], 10.0 ** -np.arange(40),
        np.r_[np.full(10, 3.0), np.full(10, 3 + 1e-9), np.arange(20)], np.repeat([1.0, 2.0], 20),
    ):
        matrix = basis * values @ basis.T
        check_components((matrix + matrix.T) / 2)
    for matrix in (np.zeros((3, 3)), np.diag([1.0, 2.0, 3.0]), np.array([[0.0, 1.0], [1.0, 0.0]]), np.array([[7.0]]), np.ones((6, 6))):
        check_components(matrix)


def rows_of(spark, vectors):
    df = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in enumerate(vectors)], "id long, v array<long>")
    return {r["id"]: r["whitening"] for r in whitening.whitened(df.repartition(3), "v", 4).collect()}


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(8)
    vectors = np.floor(rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * 40).astype(int) + 1_000_000
    vectors[100:300] = vectors[0]  # one very common vector
    got = rows_of(spark, vectors)
    white = np.array([[c["whitened"] for c in got[i]["components"]] for i in range(500)])
    assert np.allclose(white.T @ white / 500, np.eye(4), atol=1e-9) and got[0]["identity_error"] < 1e-9
    values = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    assert np.allclose([c["explained"] for c in got[7]["components"]], values[:4] / values.sum())
    sums = [int(s) for s in vectors.sum(0)]
    assert {i: r["deviation"] for i, r in got.items()} == {
        i: sum((500 * int(x) - s) ** 2 for x, s in zip(v, sums, strict=True)) for i, v in enumerate(vectors)
    }


def test_vectors_that_do_not_vary(spark):
    got = rows_of(spark, [[1, 5, 9], [3, 5, 9], [1, 5, 9]])
    assert [c["whitened"] is None for c in got[0]["components"]] == [False, True, True]
    assert got[0]["identity_error"] < 1e-9 and [round(c["explained"], 9) for c in got[1]["components"]] == [1, 0, 0]
    assert [c["whitened"] for c in rows_of(spark, [[4, 4]])[0]["components"]] == [None, None]


def test_odd_tables(spark):
    from pyspark.sql import functions as F

    schema = "id long, v array<float>, n long, whitening string"
    odd = spark.createDataFrame(
        [(1, [0.5, 1.0], 1, "a"), (1, [0.5, 1.0], 1, "a"), (None, [0.0, 2.0], None, None), (2, None, 1, ""), (3, [None, 1.0], 1, ""),
         (4, [float("nan"), 1.0], 1, ""), (5, [float("inf"), 1.0], 1, "")], schema)
    rows = odd.where(whitening.usable(F.col("v"))).withColumn("v", whitening.in_steps(F.col("v")))
    assert [r["v"] for r in rows.collect()] == [[1_000_032, 1_000_064]] * 2 + [[1_000_000, 1_000_128]]
    assert [r["whitening"]["n"] for r in whitening.whitened(rows, "v").collect()] == [3, 3, 3]
    assert whitening.whitened(rows.limit(0), "v").collect() == []
    ragged = spark.createDataFrame([(1, [1, 2]), (2, [1])], "id long, v array<long>")
    with pytest.raises(Exception):
        whitening.whitened(ragged.coalesce(1), "v")
