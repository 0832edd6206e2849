"""k-means, assignment and ranking against small hand-made vectors and NumPy brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.operators.kmeans import lloyd_per_listener
from tastemap.operators.ranking import assign_clusters, top_n_per_cluster


def brute_lloyd(rows, k, rounds=20):
    """Plain Lloyd: rows are (id, seed_pos, vec); start from the first k distinct vectors by (id, seed_pos)."""
    ordered = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    centers = []
    for _, _, v in ordered:
        if not any(np.array_equal(v, c) for c in centers):
            centers.append(np.array(v, float))
        if len(centers) == k:
            break
    centers = np.array(centers)
    pts = np.array([r[2] for r in rows], float)
    for _ in range(rounds):
        d = np.round(np.sqrt(((pts[:, None] - centers[None]) ** 2).sum(-1)), 9)
        a = d.argmin(1)
        new = centers.copy()
        for j in range(len(centers)):
            if (a == j).any():
                new[j] = pts[a == j].mean(0)
        centers = new
    sizes = np.bincount(a, minlength=len(centers))
    return centers, sizes


def make_train(spark, data, parts=None):
    rows = [(u, i, p, [float(x) for x in v], [float(x) for x in v]) for u, items in data.items() for i, p, v in items]
    df = spark.createDataFrame(rows, "user_id string, id string, seed_pos int, raw array<double>, vec array<double>")
    return df.repartition(parts) if parts else df


GOLDEN = {"g": [(s, p, v) for p, (s, v) in enumerate(
    [("s1", (0, 0)), ("s2", (2, 0)), ("s3", (10, 10)), ("s4", (12, 10))] * 3)]}


def test_golden_centres(spark):
    train = make_train(spark, GOLDEN)
    k = spark.createDataFrame([("g", 2)], "user_id string, k_used bigint")
    got = {r["cluster"]: (r["center"], r["size"]) for r in lloyd_per_listener(spark, train, k, 2).collect()}
    assert got == {0: ([1.0, 0.0], 6), 1: ([11.0, 10.0], 6)}


def test_lloyd_matches_brute_force_and_ignores_partitioning(spark):
    rng = np.random.default_rng(7)
    data = {}
    for u, n in [("a", 40), ("b", 23), ("c", 5)]:
        vecs = rng.normal(size=(n, 3)).round(3)
        vecs[3] = vecs[1]  # a repeated vector
        data[u] = [(f"t{rng.integers(0, 10**6):07d}", i, tuple(v)) for i, v in enumerate(vecs)]
    ks = {"a": 4, "b": 3, "c": 2}
    k = spark.createDataFrame(list(ks.items()), "user_id string, k_used bigint")
    results = []
    for parts, group_rows in ((1, 0), (7, 0), (3, 100), (5, 100)):
        out = lloyd_per_listener(spark, make_train(spark, data, parts), k, 3, rows_per_task=10, group_rows=group_rows)
        results.append(sorted((r["user_id"], r["cluster"], tuple(r["center"]), r["size"]) for r in out.collect()))
    assert results[0] == results[1] == results[2] == results[3]  # to the last bit, in one task or in many
    for u, rows in data.items():
        centers, sizes = brute_lloyd(rows, ks[u])
        got = [(c, s) for uu, _, c, s in results[0] if uu == u]
        assert np.allclose([c for c, _ in got], centers, atol=1e-9)
        assert [s for _, s in got] == list(sizes)


def test_centres_are_equal_on_both_sides_of_every_threshold(spark):
    """Twenty rows of values that sum differently in another order; the limits lie just below, at and above them."""
    rng = np.random.default_rng(2)
    data = {"u": [(f"t{i:03d}", i, tuple(v)) for i, v in enumerate(rng.normal(size=(20, 3)) * [1e-3, 1, 1e3] + 0.1)]}
    k = spark.createDataFrame([("u", 3)], "user_id string, k_used bigint")
    results = {tuple(sorted((r["cluster"], tuple(r["center"]), r["size"]) for r in lloyd_per_listener(
        spark, make_train(spark, data, 4), k, 3, rounds=3, rows_per_task=per_task, group_rows=group).collect()))
        for group in (19, 20, 21) for per_task in ((19, 20) if group < 20 else (20,))}
    assert len(results) == 1


def test_assignment_is_the_same_for_any_number_of_centres_at_once(spark):
    rng = np.random.default_rng(4)
    centers = spark.createDataFrame([(j, c.tolist()) for j, c in enumerate(rng.integers(0, 4, (40, 2)).astype(float)) if j != 7],
                                    "cluster int, center array<double>")
    cands = spark.createDataFrame([(f"t{i}", x.tolist()) for i, x in enumerate(rng.integers(0, 9, (60, 2)) / 2)] + [("null", None)],
                                  "id string, vec array<double>")
    results = [sorted(map(str, assign_clusters(cands, centers, 2, centers_at_once=n).collect())) for n in (1000, 40, 9, 3)]
    assert results[0] == results[1] == results[2] == results[3] and len(results[0]) == 60
    assert assign_clusters(cands, centers.limit(0), 2).count() == 0


def test_golden_ranking_both_anchors(spark):
    centers = spark.createDataFrame([(0, [1.0, 0.0]), (1, [11.0, 10.0])], "cluster int, center array<double>")
    cands = spark.createDataFrame([
        ("c1", [1.0, 1.0]), ("c2", [1.0, -1.0]), ("c3", [4.0, 4.0]), ("c4", [11.0, 12.0]),
        ("c5", [8.0, 6.0]), ("c6", [17.0, 18.0]), ("c7", [11.0, 13.0]), ("c8", None)], "id string, vec array<double>")
    scored = assign_clusters(cands, centers, 2)
    assert scored.count() == 7
    by_id = {r["id"]: (r["cluster"], r["distance"]) for r in scored.collect()}
    assert by_id["c5"] == (1, 5.0) and by_id["c3"] == (0, 5.0)
    assigned = [r["id"] for r in top_n_per_cluster(scored, 2).orderBy("cluster", "rank").collect()]
    first = [r["id"] for r in top_n_per_cluster(scored, 2, order_col="distance_to_first").orderBy("cluster", "rank").collect()]
    assert assigned == ["c1", "c2", "c4", "c7"]
    assert first == ["c1", "c2", "c5", "c4"]
    assert F is not None


def test_single_candidate_cluster_gives_one_pick(spark):
    centers = spark.createDataFrame([(0, [0.0]), (1, [10.0])], "cluster int, center array<double>")
    cands = spark.createDataFrame([("a", [0.5]), ("b", [-0.2]), ("c", [0.1]), ("d", [9.0])], "id string, vec array<double>")
    picks = top_n_per_cluster(assign_clusters(cands, centers, 1), 2).collect()
    assert sorted((r["cluster"], r["rank"], r["id"]) for r in picks) == [(0, 1, "c"), (0, 2, "b"), (1, 1, "d")]
    assert pytest is not None


def test_only_heavy_listeners_rows_are_written_for_rounds(spark, monkeypatch):
    """Listeners who fit one task are not written or shuffled for those who don't, and get the same centres."""
    from tastemap.operators import kmeans
    written, write = {}, kmeans.materialize

    def kept(df, name):
        written[name] = write(df, name)
        return written[name]

    data = {"light": [("a", 0, [0, 0]), ("b", 1, [9, 9])], "heavy": [(f"t{p}", p, [p, p % 3]) for p in range(9)]}
    train, ks = make_train(spark, data), spark.createDataFrame([("light", 1), ("heavy", 2)], "user_id string, k_used bigint")
    expected = sorted(map(tuple, lloyd_per_listener(spark, train, ks, 2).collect()))
    monkeypatch.setattr(kmeans, "materialize", kept)
    assert sorted(map(tuple, lloyd_per_listener(spark, train, ks, 2, group_rows=5).collect())) == expected
    assert {r.user_id for r in written["kmeans-train"].collect()} == {"heavy"}
