"""Clusters against plain rounds that compare every vector with every centroid, in Python's integers."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm.centroids import Centroids, cluster_vectors, embedding_clusters


def plain(rows, k, rounds, dims, scale=1024):
    """((id, cluster, distance) of every vector kept, centroids)."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    points = [[math.floor(scale * x) for x in v] for _, v in kept]
    centroids = [list(p) for p in points[:k]]

    def nearest(p):
        return min((sum((x - y) ** 2 for x, y in zip(p, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        owner = [nearest(p)[1] for p in points]
        for j in range(len(centroids)):
            members = [p for p, o in zip(points, owner) if o == j]
            if members:
                centroids[j] = [sum(xs) // len(members) for xs in zip(*members)]
    return [(i, *nearest(p)[::-1]) for (i, _), p in zip(kept, points)], centroids


@pytest.mark.parametrize("k, parts", [(8, 1), (8, 5), (1, 2), (30, 3), (500, 2)])
def test_clusters_match_plain_rounds(spark, k, parts):
    rng = np.random.default_rng(k)
    made = np.concatenate([rng.normal(c, 0.3, (60, 3)) for c in range(5)]).round(1)  # many ties and equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(7, rows[7][1]), (8, [0.0, 0.0, 0.0]), (None, [1.0, 1.0, 1.0]), (900, None), (901, []), (902, [1.0, 2.0]),
             (903, [1.0, None, 2.0]), (904, [float("nan"), 1.0, 1.0]), (905, [float("inf"), 1.0, 1.0]), (906, [-1000.5, 3.0, 2e4])]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("x")).withColumn("vector", F.lit(1))
    found, places = cluster_vectors(given.repartition(parts), k=k, rounds=4, dims=3)
    expected, centroids = plain(rows, k, 4, 3)
    assert places.tolist() == centroids
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_search_keeps_right_while_centroids_move():
    rng = np.random.default_rng(5)
    points = rng.integers(-50, 50, (2000, 4)).astype(np.int32)
    state = [np.zeros(2000, np.int32), np.ones(2000, np.int32), np.full(2000, np.inf), np.zeros(2000)]
    places, before = rng.integers(-50, 50, (25, 4)), None
    for _ in range(12):
        Centroids(places, before).search(points, *state)
        squares = ((points[:, None].astype(int) - places) ** 2).sum(2)
        assert (state[0] == squares.argmin(1)).all()
        before, places = places, places + rng.integers(-4, 5, places.shape) * (rng.random((25, 1)) < 0.5)


def test_no_vectors(spark):
    found, places = cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert found.count() == 0 and len(places) == 0


def test_clusters_of_a_folder(spark, data_root):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()]
    expected, centroids = plain(rows, 8, 10, 64)
    inertia = [sum(d for _, c, d in expected if c == j) for j in range(8)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    found = embedding_clusters(spark, f"{data_root}/odd").collect()
    assert sorted(map(tuple, found)) == sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in expected)
