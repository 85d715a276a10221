"""Clusters against measuring every centroid for every vector, in Python's own whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from faretrail.llm.centroids import clustered, nearest

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, width, k=8, rounds=10):
    """vec_id to (cluster, distance, cluster_inertia, inertia, centroid_sha256)."""
    units = {n: [math.floor(1024 * x) for x in v] for n, v in rows
             if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(units, key=lambda n: hashlib.sha256(f"3:{n}".encode()).hexdigest())[:k]
    centroids = [units[n] for n in first]

    def assign():
        return {n: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for n, v in units.items()}

    for _ in range(rounds):
        places = assign()
        for i in range(len(centroids)):
            own = [units[n] for n, (_, j) in places.items() if j == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    places = assign()
    inertia = [sum(d for d, j in places.values() if j == i) for i in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {n: (j, d, inertia[j], sum(inertia), digest[j]) for n, (d, j) in places.items()}


def test_equals_plain_clustering(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 6))
    rows = [(n, [float(x) for x in np.float32(centres[n % 5] + draw.normal(size=6) * 0.4)]) for n in range(400)]
    rows += [(400 + n, rows[n][1]) for n in range(30)]
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 5 + [None]), (904, [math.nan] * 6), (905, [math.inf] + [0.0] * 5)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    got = {r.vec_id: tuple(r)[1:] for r in clustered(docs, width=6).collect()}
    assert got == plain_clusters(rows, 6)


@pytest.mark.parametrize("count", [1, 2, 7, 40])
def test_search_finds_the_nearest_also_among_ties_and_copies(count):
    draw = np.random.default_rng(count)
    for _ in range(20):
        vectors, centroids = draw.integers(-3, 4, (60, 3)), draw.integers(-3, 4, (count, 3))
        every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_repeated_and_missing_rows(spark):
    rows = [(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [3.0, 3.0]), (2, [-1.0, 0.0]), (3, [1e30, 0.0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = clustered(docs, width=2).collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 1, 2]
    assert clustered(docs.limit(0), width=2).collect() == [] == clustered(docs, width=3).collect()
