"""Whitening against numpy's own eigenvectors, and the eigenvalue search on matrices that are hard to search."""

from __future__ import annotations

import numpy as np
import pytest

from tallyline.llm import jobs
from tallyline.llm.whitening import eigenvalues_above, strongest_components, whitened

SHAPE = "vec_id long, embedding array<float>, id string, x int"


@pytest.mark.parametrize("size", [1, 2, 30, 64])
@pytest.mark.parametrize("spread", ["even", "equal", "singular", "pairs"])
def test_components_are_the_largest_eigenvectors(size, spread):
    rng = np.random.default_rng(size)
    values = {"even": rng.random(size) + 0.1, "equal": np.ones(size), "pairs": np.repeat(rng.random(size) + 0.1, 2)[:size],
              "singular": np.where(np.arange(size) < size // 2, 0, 10.0 ** rng.uniform(-3, 3, size))}[spread]
    frame, _ = np.linalg.qr(rng.standard_normal((size, size)))
    matrix = (frame * values) @ frame.T
    matrix = (matrix + matrix.T) / 2
    assert eigenvalues_above(matrix, 0.5) == (values > 0.5).sum()
    found, vectors = strongest_components(matrix, 16)
    want = np.sort(values[values > 0])[::-1][:16]
    scale = want[0]
    assert np.allclose(found, want, atol=1e-11 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * scale)


def brute_force(vectors):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T - 1_000_000, bias=True)
    values, frame = np.linalg.eigh(covariance)
    values, frame = values[::-1][:16], frame[:, ::-1][:, :16]
    return n, ((n * x - total) ** 2).sum(axis=1), (x - total / n) @ frame / np.sqrt(values), values / np.trace(covariance)


def test_registered_job_agrees_with_numpy(spark, sf0001):
    rows = jobs.whitened_embeddings(spark, sf0001).toPandas().sort_values(["vec_id", "component"])
    table = spark.read.parquet(f"{sf0001}/embeddings.parquet").toPandas().sort_values("vec_id")
    n, deviation, want, explained = brute_force(table["embedding"].tolist())
    got = rows["whitened"].to_numpy().reshape(len(table), 16)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)
    assert set(rows["n"]) == {n} and rows["deviation"].tolist() == np.repeat(deviation, 16).tolist()
    assert np.allclose(rows["explained"], np.tile(explained, len(table))) and rows["identity_error"].max() < 1e-9


def test_copies_count_once_and_unusable_vectors_are_left_out(spark):
    vectors = [[0.5, 0.1], [0.5, 0.1], [0.9, -0.4], [-0.3, 0.2]]
    rows = [(k, v, "a", 1) for k, v in enumerate(vectors)] + [(3, vectors[3], "b", 2)]
    rows += [(7, None, None, None), (8, [0.1, None], None, None), (9, [float("nan"), 0.0], "", 0), (10, [float("inf"), 0.0], "", 0),
             (11, [], "", 0), (12, [0.5], "", 0)]
    found = whitened(spark.createDataFrame(rows, SHAPE)).toPandas()
    n, deviation, want, _ = brute_force(vectors)
    assert len(found) == 10 and set(found["n"]) == {3} == {n}
    first = found[found["component"] == 1].sort_values("vec_id")
    assert first["vec_id"].tolist() == [0, 1, 2, 3, 3]
    assert [int(d) for d in first["deviation"][:4]] == deviation.tolist()
    assert np.allclose(np.abs(first["whitened"][:4]), np.abs(want[:, 0]))


@pytest.mark.parametrize("rows", [[], [(1, None, "", 0)], [(1, [0.5, 0.5], "", 0), (2, [0.5, 0.5], "", 0)]])
def test_nothing_varies(spark, rows):
    assert whitened(spark.createDataFrame(rows, SHAPE)).count() == 0


def test_huge_entries_are_held(spark):
    rows = [(1, [1e38, 0.0], "", 0), (2, [-1e38, 1.0], "", 0), (3, [0.0, 2.0], "", 0)]
    assert whitened(spark.createDataFrame(rows, SHAPE)).where("isnan(whitened)").count() == 0
