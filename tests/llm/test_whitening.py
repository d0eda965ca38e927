"""Whitening against plain linear algebra, on made-up vectors."""

import numpy as np
import pytest

from gantry.llm import whitening


@pytest.mark.parametrize("kind", ["random", "graded", "twins", "deficient", "constant", "diagonal", "zero", "single"])
def test_directions_match_a_plain_solver(kind):
    random = np.random.default_rng(3)
    a = random.normal(size=(40, 40))
    if kind == "graded":
        a = a * np.logspace(0, -9, 40)
    if kind == "twins":  # equal singular values
        a = np.linalg.qr(a)[0] * np.repeat([3.0, 2.0, 1.0, 0.5], 10) @ np.linalg.qr(random.normal(size=(40, 40)))[0]
    if kind == "deficient":
        a[:, 5:] = a[:, :5] @ random.normal(size=(5, 35))
    if kind == "constant":
        a[:, [0, 7, 39]] = 0
    if kind == "diagonal":
        a = np.diag(np.repeat([4.0, 1.0, 0.0, 2.0], 10))
    if kind == "zero":
        a = np.zeros((4, 4))
    if kind == "single":
        a = np.array([[2.0]])
    factor = np.linalg.qr(a, "r")
    vectors, values = whitening.directions(factor, 32)
    right = np.linalg.svd(factor, compute_uv=False) ** 2
    right = right[right > 1e-20 * max(right[0], 1e-300)][:32]
    assert len(values) == len(right) and np.allclose(values, right, rtol=1e-9 if kind != "graded" else 1e-5)
    if len(values):
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-9
        assert np.abs(factor.T @ (factor @ vectors) - vectors * values).max() < 1e-12 * max(1, values[0]) * 40


def test_whitened_rows_match_a_plain_solver(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(700, 12)) @ random.normal(size=(12, 12))
    points[600:] = points[0]  # repeated vectors
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [1.0]), (904, []), (905, [float("inf")] * 12)]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + odd + [(None, [0.5] * 12)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, x int").repartition(70)
    found = whitening.whiten(frame, 5).toPandas()
    x = (np.floor(64 * np.vstack([points, [0.5] * 12])) + 1_000_000).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 701 * 5 and set(found["n"]) == {701} and found["vec_id"].isna().sum() == 5
    assert found["identity_error"].max() < 1e-9
    known = found.dropna(subset="vec_id").sort_values(["vec_id", "component"])
    whitened = known["whitened"].to_numpy().reshape(700, 5)
    plain = centred[:700] @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(whitened), np.abs(plain), atol=1e-8)
    assert np.allclose(known["explained"][:5], values[::-1][:5] / values.sum(), rtol=1e-9)
    assert known["deviation"][::5].tolist() == ((n * x - sums) ** 2).sum(axis=1)[:700].tolist()


def test_rows_without_variance_have_no_components(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(frame).count() == 0
    assert whitening.whiten(frame.limit(0)).count() == 0
