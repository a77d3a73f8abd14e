"""Whitening against a decomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import jobs
from gridlens.llm.whitening import Spectrum, fit_whitening, usable, whiten


@pytest.mark.parametrize("size,rows", [(1, 10), (5, 40), (64, 700)])
def test_updates_keep_the_decomposition(size, rows):
    draw = np.random.default_rng(size)
    vectors = np.floor(draw.normal(size=(rows, size)) * draw.uniform(0.1, 3, size) * 64) + 1e6
    vectors[rows // 2 :: 3] = vectors[0]  # repeated vectors
    if size > 1:
        vectors[:, 1] = vectors[:, 0]  # a dimension that adds nothing
    one_by_one, in_parts = Spectrum(size), Spectrum(size)
    for i in range(rows):
        one_by_one.add(vectors[i : i + 1])
    for part in np.array_split(vectors, 3):
        in_parts.add(part)
    scatter = np.cov(vectors.T, bias=True).reshape(size, size) * rows
    for found in (one_by_one, in_parts):
        assert found.n == rows and np.allclose(found.mean, vectors.mean(axis=0), rtol=1e-12)
        assert np.allclose(found.basis @ found.basis.T, np.eye(size), atol=1e-10)
        assert np.allclose(found.basis.T @ np.diag(found.values) @ found.basis, scatter, atol=1e-9 * np.abs(scatter).max())


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(900, 6)) @ draw.normal(size=(6, 6)) + 50
    vectors[:300] = vectors[0]
    vectors[:, 5] = vectors[:, 0] + vectors[:, 1]
    odd = [(1000, None), (1001, []), (1002, [1.0]), (1003, [float("nan")] * 6), (1004, [float("inf")] * 6), (1005, [1.0] * 5 + [None])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, vector array<double>").withColumn("whitened", F.lit("old"))
    rows = usable(table.repartition(40))
    model = fit_whitening(rows, 10)
    assert model.n == 900 and len(model.components) == 5 and model.identity_error < 1e-9  # one dimension follows from others
    values, basis = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert np.allclose(model.variances, values[:0:-1]) and np.allclose(np.abs(model.components @ basis[:, :0:-1]), np.eye(5), atol=1e-8)
    found = np.array([r["whitened"] for r in whiten(rows, model).collect()])
    assert found.shape == (900, 5) and np.allclose(np.cov(found.T, bias=True), np.eye(5), atol=1e-9) and np.allclose(found.mean(axis=0), 0, atol=1e-9)


def test_no_vectors_and_equal_vectors(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, vector array<double>")
    assert fit_whitening(usable(table.limit(0)), 2) is None
    model = fit_whitening(usable(table), 2)
    assert model.n == 2 and len(model.components) == 0  # nothing varies
    assert [r["whitened"] for r in whiten(table, model).collect()] == [[], []]


def test_embeddings_match_a_direct_computation(spark, odd):
    rows = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    steps = {i: [int(np.floor(c * 64)) + 1_000_000 for c in v] for i, v in rows.items() if v and all(c is not None and np.isfinite(c) for c in v)}
    n, sums = len(steps), [sum(c) for c in zip(*steps.values(), strict=True)]
    matrix = np.array(list(steps.values()), float)
    values, basis = np.linalg.eigh(np.cov(matrix.T, bias=True))
    found = jobs.whitened_embeddings(spark, odd).collect()
    assert len(found) == 32 * n
    for r in found:
        own = steps[r["vec_id"]]
        assert r["n"] == n and r["deviation"] == sum((n * x - s) ** 2 for x, s in zip(own, sums, strict=True)) and r["identity_error"] <= 1e-9
        e, v = values[-r["component"]], basis[:, -r["component"]]
        assert r["explained"] == pytest.approx(e / values.sum(), rel=1e-9)
        assert abs(r["whitened"]) == pytest.approx(abs((np.array(own) - np.array(sums) / n) @ v) / np.sqrt(e), abs=1e-6)
