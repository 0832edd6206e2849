import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.functions import kernels
from tastemap.functions.kernels import nearest
from tastemap.functions.vectors import assemble, distance, nearest_center
from tastemap.operators.seeds import page_requests


def test_page_offsets(spark):
    df = spark.createDataFrame([("a", 0), ("b", 100), ("c", 101), ("d", 250), ("e", None)], "playlist_id string, total bigint")
    got = {}
    for r in page_requests(df).collect():
        got.setdefault(r["playlist_id"], []).append(r["offset"])
    assert {k: sorted(v) for k, v in got.items()} == {"a": [0], "b": [0], "c": [0, 100], "d": [0, 100, 200], "e": [0]}


def test_assemble_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    got = [r[0] for r in df.select(assemble(["a", "b"])).collect()]
    assert got == [[1.0, 2.0], None, None]


def test_nearest_center_ties_go_to_lower_cluster(spark):
    df = spark.createDataFrame([([1.0, 0.0],)], "v array<double>")
    centers = F.array(F.struct(F.lit(1).alias("cluster"), F.array(F.lit(2.0), F.lit(0.0)).alias("center")),
                      F.struct(F.lit(0).alias("cluster"), F.array(F.lit(0.0), F.lit(0.0)).alias("center")))
    row = df.select(nearest_center("v", centers, 2).alias("n"), distance("v", F.array(F.lit(0.0), F.lit(0.0)), 2).alias("d")).first()
    assert row["n"]["cluster"] == 0 and row["n"]["distance"] == 1.0 and row["d"] == 1.0


def test_numpy_kernel_matches_brute_force():
    rng = np.random.default_rng(3)
    pts, cs = rng.normal(size=(500, 12)), rng.normal(size=(7, 12))
    idx, dist = nearest(pts, cs)
    brute = np.sqrt(((pts[:, None, :] - cs[None]) ** 2).sum(-1))
    assert (idx == brute.argmin(1)).all()
    assert np.allclose(dist, brute.min(1))
    tie_idx, _ = nearest(np.array([[1.0, 0.0]]), np.array([[0.0, 0.0], [2.0, 0.0]]))
    assert tie_idx[0] == 0
    many = rng.normal(size=(300, 12))
    many[17] = many[3]  # a duplicated centre: the lower index must win
    idx2, dist2 = nearest(pts, many)
    brute2 = np.sqrt(((pts[:, None, :] - many[None]) ** 2).sum(-1))
    expect = np.array([np.flatnonzero(np.round(r, 9) == np.round(r, 9).min())[0] for r in brute2])
    assert (idx2 == expect).all() and np.allclose(dist2, brute2.min(1))
    dup_idx, _ = nearest(many[[17]], many)
    assert dup_idx[0] == 3


@pytest.mark.parametrize("k", [1, 3, 40])
def test_nearest_points_of_each_centre_are_among_the_contenders(k, monkeypatch):
    monkeypatch.setattr(kernels, "_BLOCK_CELLS", 700 * k)  # takes several blocks
    rng = np.random.default_rng(k)
    for digits in (9, 0):  # whole numbers make many equal distances
        points, centers = rng.normal(size=(2000, 3)).round(digits), rng.normal(size=(k, 3)).round(digits)
        for n in (1, 2, 5):
            index, distance = kernels.nearest(points, centers)
            some = kernels.contenders(points, centers, n)
            for c in range(k):
                mine = np.flatnonzero(index == c)
                assert set(mine[np.argsort(distance[mine], kind="stable")[:n]]) <= set(some)
            if digits:
                assert len(some) < 5 * k * n
