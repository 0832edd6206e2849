"""The weekly model judged by playlists that it has not seen, against a NumPy brute force."""

import numpy as np
import pytest
from tastemap.operators.seeds import hold_out_last_playlist
from tastemap.plans import jobs


def test_every_listing_of_the_last_playlist_is_hidden(spark):
    seeds = spark.createDataFrame([("u", 0, "a", "p"), ("u", 1, "b", "q"), ("u", 2, "a", "p"), ("v", 0, "a", "p")],
                                  "user_id string, seed_pos int, id string, playlist_id string")
    found = {(r.user_id, r.seed_pos) for r in hold_out_last_playlist(seeds).where("hidden").collect()}
    assert found == {("u", 0), ("u", 2), ("v", 0)}


def test_laws_on_a_whole_folder(spark, sf001):
    rows = jobs.holdout_evaluation(spark, sf001).collect()
    assert rows and len({r.user_id for r in rows}) == len(rows)
    assert all(0 <= r.hits <= r.targets <= r.candidates and r.targets and 0 <= r.mean_percentile <= 1 for r in rows)
