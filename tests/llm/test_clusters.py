"""Exact clusters against a plain version, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from lathe.llm import clusters


def plain_clusters(rows, count, rounds, width, scale, seed):
    """Every vector compared with every centroid, in Python integers."""
    kept = {}
    for i, v in rows:
        if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v):
            kept[i] = [int(np.floor(scale * float(np.float32(x)))) for x in v]
    start = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:count]
    centroids = [kept[i] for i in start]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        placed = {i: nearest(v)[1] for i, v in kept.items()}
        for k in range(len(centroids)):
            own = [kept[i] for i in kept if placed[i] == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    final = {i: nearest(v) for i, v in kept.items()}
    inertia = [sum(d for d, k in final.values() if k == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for i, (d, k) in final.items())


def made_up_vectors(width):
    rng = np.random.RandomState(2)
    centres = rng.randn(5, width)
    rows = [(i, (centres[i % 5] + rng.choice([0.05, 0.6]) * rng.randn(width)).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(80)]  # many copies
    rows += [(2000, None), (2001, [1.0] * (width - 1)), (2002, [float("nan")] * width), (2003, [None] + [0.5] * (width - 1))]
    rows += [(2004, [float("inf")] * width), (2005, [0.0] * width), (2006, [])]
    return rows


@pytest.mark.parametrize("count, rounds", [(8, 10), (3, 4), (1, 2)])
def test_clusters_equal_brute_force(spark, count, rounds):
    rows = made_up_vectors(16)
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    got = clusters.cluster_vectors(table, count, rounds, components=16)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(tuple(r) for r in got.collect()) == plain_clusters(rows, count, rounds, 16, 1024, 3)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert clusters.cluster_vectors(spark.createDataFrame([], schema), components=4).collect() == []
    assert clusters.cluster_vectors(spark.createDataFrame([(1, [1.0])], schema), components=4).collect() == []
    rows = [(1, [1.0, 2.0]), (2, [5.0, 2.0]), (None, [5.5, 2.0]), (3, [1e9, 0.0])]
    got = clusters.cluster_vectors(spark.createDataFrame(rows, schema), components=2).collect()
    assert len(got) == 4 and len({r.cluster for r in got}) == 3


def test_centroids_never_come_nearer_than_the_limit():
    """Random spheres and moves in the plane and in space."""
    rng = np.random.RandomState(1)
    tighter = 0
    for _ in range(300):
        width = rng.randint(2, 5)
        old = 5 * rng.randn(4, width)
        new = old + rng.choice([0.1, 2.0]) * rng.randn(4, width)
        radii = rng.rand(4) * rng.choice([0.5, 6.0])
        limits = clusters.approach_limits(old, new, radii)
        drift = np.sqrt(((new - old) ** 2).sum(axis=1))
        for i in range(4):
            aside = rng.randn(500, width)
            points = old[i] + aside / np.sqrt((aside**2).sum(axis=1))[:, None] * radii[i]
            for j in set(range(4)) - {i}:
                nearer = np.sqrt(((points - old[j]) ** 2).sum(axis=1)) - np.sqrt(((points - new[j]) ** 2).sum(axis=1))
                assert nearer.max() <= limits[i] + 1e-9
            tighter += limits[i] < 0.9 * max(drift[j] for j in range(4) if j != i)
    assert tighter > 300


def test_bounds_spare_most_comparisons(monkeypatch):
    """Two far groups: once settled, no vector is compared with every centroid."""
    rng = np.random.RandomState(3)
    x = np.concatenate([rng.randint(0, 50, (200, 8)), rng.randint(5000, 5050, (200, 8))]).astype(np.int64)
    centroids = np.array([[25] * 8, [5025] * 8], dtype=np.int64)
    still = clusters.Move(centroids, np.zeros(2), np.zeros(2))
    cluster, upper, lower = clusters.settle(x, np.zeros(400, np.int32), np.full(400, np.inf), np.zeros(400), still)
    new = centroids + 3
    radii = np.array([upper[cluster == k].max() for k in (0, 1)])
    move = clusters.Move(new, np.sqrt(((new - centroids) ** 2).sum(axis=1)), clusters.approach_limits(centroids, new, radii))
    compared = []
    monkeypatch.setattr(clusters, "squared_distances", lambda rows, c: compared.append(len(rows)) or np.zeros((len(rows), len(c)), np.int64))
    again, _, _ = clusters.settle(x, cluster, upper, lower, move)
    assert compared == [0] and (again == cluster).all()
