"""Clustering and whitening of vectors against plain NumPy, with odd rows among them."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from riskframe.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, n string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Vectors in groups, with repeats and ties, and some that are null, broken or of another length."""
    r = np.random.default_rng(5)
    good = [(i, (r.normal(size=64) * 0.1 + i % 5).tolist()) for i in range(120)]
    good += [good[3], good[4], (500, good[3][1]), (None, good[7][1])]
    broken = [(600, None), (601, []), (602, [1.0] * 63), (603, [math.nan] + [0.0] * 63), (604, [math.inf] * 64), (605, [None] + [0.0] * 63)]
    return good, broken


def test_planes_give_exact_products():
    r = np.random.default_rng(1)
    a, b = r.integers(-1000, 1000, (50, 64)), r.integers(-1000, 1000, (7, 64))
    pa, pb = centroids.pack(a, 11), centroids.pack(b, 11)
    assert pa.shape == (50, 11) and (centroids.dot(pa, pb) == a @ b.T).all()
    assert (centroids.unpack(pa.view(np.int64)) == a).all()


def brute_clusters(rows, k, rounds):
    """Centroids, and the cluster and distance of each row."""
    x = np.array([[math.floor(64 * np.float32(c).astype(float)) for c in v] for _, v in rows])
    name = lambda i: hashlib.sha256(":".join(["1", *([] if rows[i][0] is None else [str(rows[i][0])])]).encode()).hexdigest()
    c = x[sorted(range(len(x)), key=name)[:k]].copy()
    for _ in range(rounds):
        near = ((x[:, None] - c) ** 2).sum(2).argmin(1)
        for j in range(len(c)):
            if (near == j).any():
                c[j] = x[near == j].sum(0) // (near == j).sum()
    distances = ((x[:, None] - c) ** 2).sum(2)
    return c, distances.argmin(1), distances.min(1)


def test_clusters_match_brute_force(spark, rows):
    good, broken = rows
    found = centroids.fit_centroids(vectors(spark, good + broken), 6, 3)
    c, cluster, distance = brute_clusters(good, 6, 3)
    assert (found.centroids == c).all()
    got = sorted(map(str, found.assign().collect()))
    assert got == sorted(f"Row(vec_id={i}, cluster={a}, distance={d})" for (i, _), a, d in zip(good, cluster, distance))


def test_clusters_of_few_and_no_vectors(spark, rows):
    good, broken = rows
    few = centroids.fit_centroids(vectors(spark, good[:2]), 6, 3)
    assert len(few.centroids) == 2 and few.assign().where("distance = 0").count() == 2
    assert centroids.fit_centroids(vectors(spark, broken), 6, 3).assign().count() == 0
    with pytest.raises(ValueError, match="bit planes"):
        centroids.fit_centroids(vectors(spark, [(1, [1e30] * 64)]), 6, 3)


def test_components_of_a_graded_matrix_are_precise():
    r = np.random.default_rng(2)
    q, _ = np.linalg.qr(r.normal(size=(9, 9)))
    values = 10.0 ** -np.arange(9)
    found, components = whitening.principal_components(q * values @ q.T)
    assert np.allclose(found, values, rtol=1e-6) and np.allclose(np.abs(components.T @ q), np.eye(9), atol=1e-6)
    values, components = whitening.principal_components(np.ones((4, 4)))
    assert np.allclose(values, [4]) and np.allclose(np.abs(components), 0.5)
    assert len(whitening.principal_components(np.zeros((3, 3)))[0]) == 0


def test_whitening_matches_eigenvectors(spark, rows):
    good, broken = rows
    result, fit, error = whitening.whiten_vectors(vectors(spark, good + broken), 32)
    x = np.array([[math.floor(64 * np.float32(c).astype(float)) + 1_000_000 for c in v] for _, v in good])
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    assert fit.n == n and error < 1e-9 and np.allclose(fit.values, values[::-1][:32]) and math.isclose(fit.total, values.sum())
    got = {r["vec_id"]: r for r in result.collect()}
    assert result.count() == n
    deviations = ((n * x - total) ** 2).sum(1)
    for (i, _), row, deviation in zip(good, centred, deviations):
        assert np.allclose(np.abs(got[i]["whitened"]), np.abs(row @ components[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])), atol=1e-6)
        assert int(got[i]["deviation"]) == deviation


def test_whitening_needs_vectors_that_differ(spark, rows):
    good, broken = rows
    for few in (broken[:2], good[:1] * 3):
        result, fit, error = whitening.whiten_vectors(vectors(spark, few), 32)
        assert result.count() == 0 and fit is None and error == 0
    two, fit, _ = whitening.whiten_vectors(vectors(spark, good[:2]), 32)
    assert len(fit.values) == 1 and sorted(round(r["whitened"][0], 9) for r in two.collect()) == [-1, 1]


def test_large_deviations_stay_exact():
    fit = whitening.Whitening(1 << 40, np.array([0], object), np.ones(1), np.eye(1), 1.0)
    assert fit.deviations(np.array([[1 << 30]])).tolist() == [[1 << 70]]
