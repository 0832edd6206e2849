"""Ingestion on hand-made landed responses.

All ids, bodies and listeners below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tastemap.operators.seeds import collect_seeds, id_batches
from tastemap.schemas import API_RESPONSES, FEATURES_LOOKUP, LISTING, PAGE, TRACKS_LOOKUP
from tastemap.sources import bodies
from tastemap.sources import responses as resp


def ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def listing(ids, total=None):
    return json.dumps({"items": [None if i is None else {"id": i, "name": "n", "public": True, "tracks": {"total": 1}}
                                 for i in ids], "limit": 50, "offset": 0, "total": total or len(ids)})


def page(ids, total):
    return json.dumps({"items": [{"track": None} if i == "NULLTRACK" else {"track": {"id": i}} for i in ids],
                       "limit": 100, "offset": 0, "total": total})


ROWS = [
    # response_id, user, endpoint, params, status, body, fetched, landed
    (1, "u1", "users/u1/playlists", {"limit": "50", "offset": "0"}, 200, listing(["p1", "p2", "p1"]), ts(2), ts(2, 1)),
    (2, "u1", "users/u1/playlists", {"limit": "50", "offset": "0"}, 200, listing(["p1", None, "p2"]), ts(9), ts(9, 1)),
    # an older fetch landing late must not replace the newer one
    (3, "u1", "users/u1/playlists", {"limit": "50", "offset": "0"}, 200, listing(["px"]), ts(5), ts(12)),
    (4, "u1", "playlists/p1/tracks", None, 200, page(["t1", "NULLTRACK", "t2", "t1"], 4), ts(9), ts(9, 2)),
    (5, "u1", "playlists/p2/tracks", {}, 200, "  " + page(["t3"], 101) + "\n", ts(9), ts(9, 2)),
    (6, "u1", "playlists/p2/tracks", {"offset": "100"}, 429, "{}", ts(9), ts(9, 2)),
    (7, "u1", "playlists/p2/tracks", {"offset": "100"}, 503, None, ts(9, 1), ts(9, 2)),
    (8, "u1", "playlists/p3/tracks", {"offset": "0"}, 200, '{"items":[{"track":{"id":"t9"}', ts(9), ts(9, 2)),
    (9, "u1", "tracks", {"ids": "t1,t2"}, 200, '{"foo": []}', ts(9), ts(9, 3)),
    (10, "u1", "tracks", {"ids": "t1,t2"}, 502, "<html>bad gateway</html>", ts(8), ts(9, 3)),
    (11, "u1", "audio-features", {"ids": "t1,t2"}, 200,
     json.dumps({"audio_features": [{"id": "t1", "key": 5, "tempo": 1.2e2}, None]}), ts(9), ts(9, 3)),
    # a re-delivered copy with a later landing
    (11, "u1", "audio-features", {"ids": "t1,t2"}, 200,
     json.dumps({"audio_features": [{"id": "t1", "key": 5, "tempo": 1.2e2}, None]}), ts(9), ts(10)),
]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(ROWS, API_RESPONSES)


def test_quarantine_reasons(landed):
    got = {r["response_id"]: r["reason"] for r in resp.quarantine_bad_responses(landed).collect()}
    assert got == {6: "http_status", 7: "http_status", 8: "invalid_json", 9: "wrong_shape", 10: "http_status"}


def test_only_one_well_formed_object_is_a_body(spark):
    """Bodies made up for the test; each is judged as a listing."""
    bodies = {
        None: ['{"items":[]}', ' \n{"items":[1]}\t', '{"items":[],"items":[2]}', '{"a":{"b":1,"b":2},"items":[]}', '{"items":["~end~"]}'],
        "invalid_json": [None, "", "[]", "{}{}", '{"items":[]},"~end~"', '{"items":[]},"~end~",null', '{"items":[],"items":[]},"~end~"', '{"items":[]',
                         "{'items':[],'items':[]}", '{"a":NaN,"a":1,"items":[]}', '{"items":[]} x', '"{"'],
        "wrong_shape": ["{}", '{"items":{}}', '{"items":null}', '{"a":1,"a":2}', '{"a":1,"a":2,"items":"x"}'],
    }
    cases = [(reason, body) for reason, some in bodies.items() for body in some]
    rows = [(k, "u1", "users/u1/playlists", None, 200, body, ts(2), ts(2)) for k, (_, body) in enumerate(cases)]
    found = {r.response_id: r.reason for r in resp.with_request_key(spark.createDataFrame(rows, API_RESPONSES)).collect()}
    assert [(found[k], body) for k, (_, body) in enumerate(cases)] == cases


def test_dedupe_keeps_earliest_landing(landed):
    rows = {r["response_id"]: r for r in resp.dedupe_landed_responses(landed).collect()}
    assert len(rows) == 11 and rows[11]["landed_at"] == ts(9, 3)


def test_current_response_per_request(landed):
    states = resp.request_states(landed)
    cur = {(r["endpoint"], r["offset"], r["ids"]): (r["response_id"], r["n_fetches"])
           for r in resp.current_responses(states).collect()}
    assert cur[("users/u1/playlists", 0, None)] == (2, 3)
    assert cur[("playlists/p1/tracks", 0, None)] == (4, 1)
    assert cur[("playlists/p2/tracks", 0, None)] == (5, 1)
    assert ("playlists/p2/tracks", 100, None) not in cur
    assert ("tracks", None, "t1,t2") not in cur
    assert cur[("audio-features", None, "t1,t2")] == (11, 1)
    last = {r["endpoint"] + str(r["offset"]): r["last_status"] for r in states.collect()}
    assert last["playlists/p2/tracks100"] == 503


def test_flatten_and_seeds(landed):
    current = resp.current_responses(resp.request_states(landed))
    playlists = bodies.user_playlists(current)
    assert sorted((r["playlist_pos"], r["playlist_id"]) for r in playlists.collect()) == [(0, "p1"), (2, "p2")]
    entries = bodies.playlist_tracks(current)
    assert sorted((r["playlist_id"], r["track_pos"], r["track_id"]) for r in entries.collect()) == [
        ("p1", 0, "t1"), ("p1", 2, "t2"), ("p1", 3, "t1"), ("p2", 0, "t3")]
    seeds = collect_seeds(playlists, entries)
    assert sorted((r["seed_pos"], r["id"]) for r in seeds.collect()) == [(0, "t1"), (1, "t2"), (2, "t1"), (3, "t3")]
    feats = bodies.seed_audio_features(current).collect()
    assert [(r["id"], r["key"], r["tempo"]) for r in feats] == [("t1", 5, 120.0)]


def test_id_batches_boundary(spark):
    seeds = spark.createDataFrame([("u", i, f"t{i:03d}") for i in range(51)] + [("v", i, f"t{i:03d}") for i in range(50)]
                                  + [("v", 50, "t000")], "user_id string, seed_pos int, id string")
    got = {(r["user_id"], r["batch"]): (r["n_ids"], r["ids"].split(",")[0]) for r in id_batches(seeds, chunk=7).collect()}
    assert got == {("u", 0): (50, "t000"), ("u", 1): (1, "t050"), ("v", 0): (50, "t000")}
    assert F is not None


def test_ingest_job_writes_typed_tables_and_reruns_cleanly(spark, sf001):
    import os
    import tempfile

    from tastemap.plans import jobs

    out = tempfile.mkdtemp(prefix="ingest-")
    first = sorted(map(tuple, jobs.ingest_api_responses(spark, sf001, out_dir=out).collect()))
    typed = {name: sorted(map(tuple, spark.read.parquet(os.path.join(out, name)).collect()))
             for name in ("user_playlists", "playlist_tracks", "track_metadata", "seed_audio_features", "quarantine")}
    assert typed["user_playlists"] == sorted(map(tuple, jobs.user_playlists(spark, sf001).collect()))
    assert typed["playlist_tracks"] == sorted(map(tuple, jobs.playlist_tracks(spark, sf001).collect()))
    assert typed["track_metadata"] == sorted(map(tuple, jobs.track_metadata(spark, sf001).collect()))
    assert typed["seed_audio_features"] == sorted(map(tuple, jobs.seed_audio_features(spark, sf001).collect()))
    again = sorted(map(tuple, jobs.ingest_api_responses(spark, sf001, out_dir=out).collect()))
    assert again == first
    for name, rows in typed.items():
        assert sorted(map(tuple, spark.read.parquet(os.path.join(out, name)).collect())) == rows


def test_bodies_are_shuffled_once(spark):
    """Bodies are nearly all of the bytes that grouping responses by request moves."""
    rows = [(k, "u", "playlists/p/tracks", {"offset": "0"}, 200, page(["a"], 1), ts(1, k), ts(2)) for k in range(3)]
    landed = spark.createDataFrame(rows, API_RESPONSES)
    states = resp.request_states(landed)
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert [(r.current.response_id, r.n_fetches) for r in states.collect()] == [(2, 3)]


def test_only_repeated_requests_shuffle_their_bodies(landed):
    lone, repeated = resp.lone_and_repeated(landed)
    assert {r["response_id"] for r in lone.collect()} == {4, 5, 8}
    assert {r["response_id"] for r in repeated.collect()} == {1, 2, 3, 6, 7, 9, 10, 11}
    assert "hashpartitioning" not in lone._jdf.queryExecution().executedPlan().toString()
    current = resp.current_responses(resp.request_states(landed))
    by_kind = [r for kind in (LISTING, PAGE, TRACKS_LOOKUP, FEATURES_LOOKUP) for r in resp.current_of_kind((lone, repeated), kind).collect()]
    assert sorted(map(str, by_kind)) == sorted(map(str, current.collect())) != []
    assert sorted(map(str, resp.answered_requests((lone, repeated)).drop("current").collect())) == sorted(map(str, current.select(*resp.REQUEST).collect()))
    assert sorted(map(str, resp.landed_request_states(landed).collect())) == sorted(map(str, resp.request_states(landed).collect()))


def test_responses_in_too_few_files_are_not_split(landed):
    assert resp.lone_and_repeated(landed.coalesce(1)) is None
