"""Artists' new tracks, popularity over time, and the reasons for picks."""

import datetime as dt

import numpy as np
import pytest
from tastemap.operators.catalog import artist_releases, popularity_history
from tastemap.plans import jobs


def test_releases_need_a_real_date_and_skip_what_a_listener_has(spark):
    tracks = spark.createDataFrame(
        [("a1", "A", "2019"), ("a2", "A", "2019-01"), ("a3", "A", "2020-02-29"), ("a4", "A", "2021-02-29"), ("a5", "A", "19-1-1"), ("a6", "A", None),
         ("a7", "A", "2024-05-01"), ("b1", "B", "2023-12"), ("c1", "C", "2025")], "id string, artist_id string, release_date string")
    seeds = spark.createDataFrame([("u", "a7"), ("u", "a7"), ("u", "b1"), ("u", "unknown"), ("v", "a1")], "user_id string, id string")
    found = [tuple(r)[:4] + (str(r.released), r.artist_seeds) for r in artist_releases(tracks, seeds, 2).orderBy("user_id", "rank").collect()]
    assert found == [("u", 1, "a3", "A", "2020-02-29", 1), ("u", 2, "a1", "A", "2019-01-01", 1),
                     ("v", 1, "a7", "A", "2024-05-01", 1), ("v", 2, "a3", "A", "2020-02-29", 1)]


def test_popularity_periods_join_over_days(spark):
    day = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    at = [day + dt.timedelta(hours=7 * k) for k in range(6)]
    tracks = spark.createDataFrame([("t", at[0], 5), ("t", at[0], 5), ("t", at[3], 7), ("t", at[4], None)], "id string, updated_at timestamp, popularity bigint")
    seen = spark.createDataFrame([("t", at[0], 9, 0, 1), ("t", at[1], 1, 0, 5), ("t", at[2], 2, 0, 5), ("t", at[4], 3, 1, 5), ("t", at[4], 3, 0, 7),
                                  ("t", at[5], 4, 0, 5), ("t", at[5], 3, 0, 8)], "id string, at timestamp, response_id bigint, pos int, popularity bigint")
    found = [(r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(), r.popularity, r.observations)
             for r in popularity_history(tracks, seen).orderBy("valid_from").collect()]
    assert found == [(at[0].timestamp(), at[3].timestamp(), 5, 3), (at[3].timestamp(), at[5].timestamp(), 7, 2), (at[5].timestamp(), None, 5, 1)]


def test_every_pick_is_explained_by_a_seed(spark, sf001):
    found = jobs.explain_picks(spark, sf001).toPandas()
    picks = jobs.recommend_all_listeners_lloyd(spark, sf001).toPandas()
    keys = ["user_id", "cluster", "rank", "id"]
    assert sorted(map(tuple, found[keys].to_numpy())) == sorted(map(tuple, picks[keys].to_numpy()))
    seeds = {(r.user_id, r.id) for r in jobs.collect_seeds(spark, sf001).collect()}
    assert set(zip(found["user_id"], found["because_id"])) <= seeds and (found["because_id"] != found["id"]).all()
