"""All-listener catalog scoring against a NumPy brute force over every (listener, track) pair."""

import re

import numpy as np
import pandas as pd
import pytest
from tastemap.operators.pool import pool_moments
from tastemap.plans import jobs
from tastemap.plans.recommend import seed_training_rows
from tastemap.schemas import FEATURES_13


def test_similar_tracks_of_a_catalog(spark, sf001):
    found = jobs.similar_tracks(spark, sf001).toPandas()
    whole = jobs.assemble_features(spark, sf001).toPandas().dropna()
    assert set(found["id"]) == set(whole["id"]) and (found.groupby("id").size() == min(10, len(whole) - 1)).all()
    x = np.stack(whole.iloc[:, -1])
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    place = {i: k for k, i in enumerate(whole["id"])}
    a, b = (z[found[c].map(place)] for c in ("id", "neighbour_id"))
    assert np.allclose(np.sqrt(((a - b) ** 2).sum(1)), found["distance"])
    tenth = np.sort(np.sqrt(((z[:, None] - z) ** 2).sum(2)), axis=1)[:, 10]
    assert (found["distance"] <= tenth[found["id"].map(place)] + 1e-9).all()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_seed_rows_are_shuffled_without_copies_of_their_features(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbers = ", ".join(f"{f} double" for f in FEATURES_13)
        seeds = spark.createDataFrame([("u", 0, "t", *[1.0] * 13)], f"user_id string, seed_pos int, id string, {numbers}")
        catalog = spark.createDataFrame([("t", *[2.0] * 13), ("v", *[3.0] * 13)], f"id string, {numbers}")
        moments = pool_moments(catalog, seeds)
        assert not re.search(r"hashpartitioning\(user_id#\d+, id#", _plan(moments))
        rows = _plan(seed_training_rows(seeds, moments))
        assert 0 <= rows.index(" AS raw#") < rows.index("SortMergeJoin")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
