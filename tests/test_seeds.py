"""Seed positions of playlists that are cut into pieces."""

import pytest

from tastemap.operators.seeds import cluster_count, collect_seeds


@pytest.mark.parametrize("chunk", [1, 3, 10_000])
def test_positions_do_not_depend_on_the_pieces(spark, chunk):
    entries = {"long": [0, 1, 2, 5, 6, 7, 9, 100], "short": [4], "unlisted": [0]}
    listed = [("u", 0, "short"), ("u", 2, "long"), ("u", 3, "empty"), ("u", 4, "long"), ("u", 9, "short"), ("v", 1, "long")]
    expected = {u: [(f"{p}{t}", p) for v, _, p in listed if v == u for t in entries.get(p, [])] for u in "uv"}
    found = collect_seeds(spark.createDataFrame(listed, "user_id string, playlist_pos int, playlist_id string"),
                          spark.createDataFrame([(p, t, f"{p}{t}") for p, ts in entries.items() for t in ts],
                                                "playlist_id string, track_pos bigint, track_id string"), chunk)
    got = {u: [] for u in "uv"}
    for r in found.orderBy("user_id", "seed_pos").collect():
        assert r.seed_pos == len(got[r.user_id])
        got[r.user_id].append((r.id, r.playlist_id))
    assert got == expected


def test_vectors_are_counted_once_each(spark):
    seeds = spark.createDataFrame([("u", x, y) for x, y in [(0.0, 1.0), (-0.0, 1.0), (1.0, 0.0), (1.0, 0.0), (None, 1.0), (0.5, 0.5)]] + [("v", None, 1.0)],
                                  "user_id string, x double, y double")
    found = {r.user_id: (r.n_seeds, r.k, r.n_vectors, r.k_used) for r in cluster_count(seeds, seeds, 1, ["x", "y"]).collect()}
    assert found == {"u": (6, 6, 3, 3), "v": (1, 1, 0, 0)}
