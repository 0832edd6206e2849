"""Laws of the randomly initialised single-listener recommender (its centres are not fixed)."""

import numpy as np
import pytest

from tastemap.plans import jobs
from tastemap.schemas import FEATURES_12, FEATURES_13


@pytest.mark.parametrize("job, features, n", [(jobs.recommend_for_listener, FEATURES_12, 2), (jobs.recommend_fixed_k, FEATURES_13, 5)])
def test_picks_of_one_listener(spark, sf001, job, features, n):
    picks = job(spark, sf001).collect()
    pool = jobs.pool_zscore(spark, sf001).collect()
    seeds = {r["id"] for r in pool if r["is_seed"]}
    cands = {r["id"]: np.array([r[f] for f in features], float) for r in pool
             if not r["is_seed"] and all(r[f] is not None for f in features)}
    assert picks, "the busiest listener has usable seeds"
    ids = [r["id"] for r in picks]
    assert len(ids) == len(set(ids)) and not set(ids) & seeds and set(ids) <= set(cands)
    centers = {r["cluster"]: np.array(r["center"]) for r in picks}
    by_cluster = {}
    for r in picks:
        assert np.isclose(r["distance"], np.linalg.norm(cands[r["id"]] - np.array(r["center"])))
        by_cluster.setdefault(r["cluster"], []).append(r)
    for c, rows in by_cluster.items():
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) <= n and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all((a["distance"], a["id"]) <= (b["distance"], b["id"]) for a, b in zip(rows, rows[1:]))
    # No unpicked candidate whose nearest returned centre is c lies closer to c than c's last pick.
    cs = np.array([centers[c] for c in sorted(centers)])
    keys = sorted(centers)
    for i, v in cands.items():
        if i in ids:
            continue
        d = np.linalg.norm(cs - v, axis=1)
        c = keys[int(np.round(d, 9).argmin())]
        last = by_cluster[c][-1]
        if len(by_cluster[c]) == n:
            assert (round(d.min(), 9), i) >= (round(last["distance"], 9), last["id"])


def test_candidate_cluster_sizes_cover_every_candidate(spark, sf001):
    from pyspark.sql import functions as F

    from tastemap.functions.vectors import is_usable
    from tastemap.plans.inputs import Inputs

    sizes = jobs.candidate_cluster_sizes(spark, sf001)
    per_user = {r["user_id"]: (r["c"], r["s"]) for r in
                sizes.groupBy("user_id").agg(F.sum("candidates").alias("c"), F.sum("seeds").alias("s")).collect()}
    inp = Inputs(spark, sf001)
    usable = {r["id"] for r in inp.catalog.where(is_usable(FEATURES_12)).select("id").collect()}
    seeds, usable_seed_rows = {}, {}
    for r in inp.seed_rows.collect():
        seeds.setdefault(r["user_id"], set()).add(r["id"])
        if all(r[f] is not None and r[f] == r[f] for f in FEATURES_12):
            usable_seed_rows[r["user_id"]] = usable_seed_rows.get(r["user_id"], 0) + 1
    assert per_user
    for user, (candidates, trained) in per_user.items():
        assert candidates == len(usable - seeds[user])
        assert trained == usable_seed_rows[user]


def check_labels(rows, vectors):
    """Every row of ``vectors`` has a label, and its centre is the nearest of the at most four that were returned."""
    assert sorted(map(repr, (r[0] for r in rows))) == sorted(map(repr, (key for key, _ in vectors)))
    centers = {r[1]: tuple(r[2]) for r in rows}
    assert 1 < len(set(centers.values())) <= 4 and all(centers[r[1]] == tuple(r[2]) for r in rows)
    given = {}
    for key, v in vectors:
        given.setdefault(key, v)
    for key, _, center in rows:
        apart = [np.linalg.norm(given[key] - np.array(c)) for c in centers.values()]
        assert np.linalg.norm(given[key] - np.array(center)) <= min(apart) + 1e-6


def vector(row):
    values = [row[f] for f in FEATURES_13]
    return None if any(v is None or v != v for v in values) else np.array(values, float)


def test_segment_minmax_labels_candidates(spark, sf001):
    rows = [(r.id, r.source, vector(r)) for r in jobs.append_seed_tracks(spark, sf001).collect()]
    seeds, rows = {i for i, source, _ in rows if source == "seed"}, [r for r in rows if r[2] is not None]
    x = np.stack([v for *_, v in rows])
    low, high = x.min(0), x.max(0)
    scaled = np.where(high == low, 0.5, (x - low) / np.where(high == low, 1, high - low))
    for use_scaled, values in ((True, scaled), (False, x)):
        found = jobs.segment_minmax(spark, sf001, use_scaled=use_scaled).collect()
        check_labels([(r.id, r.cluster, r.center) for r in found], [(r[0], v) for r, v in zip(rows, values) if r[0] not in seeds])


def test_segment_separately_scaled_labels_the_catalog(spark, sf001):
    sided = jobs.unit_variance_scale_by(spark, sf001).where("side = 'catalog'").collect()
    found = jobs.segment_separately_scaled(spark, sf001).collect()
    check_labels([(r.id, r.cluster, r.center) for r in found], [(r.id, vector(r)) for r in sided])


def test_segment_pool_labels_every_row(spark, sf001):
    pool = [((r.id, r.seed_pos, r.is_seed), vector(r)) for r in jobs.listener_pool(spark, sf001).collect()]
    pool = [(key, v) for key, v in pool if v is not None]
    spread = np.stack([v for _, v in pool]).std(0, ddof=1)
    found = jobs.segment_pool(spark, sf001).collect()
    check_labels([((r.id, r.seed_pos, r.is_seed), r.cluster, r.center) for r in found],
                 [(key, np.where(spread == 0, 0, v / np.where(spread == 0, 1, spread))) for key, v in pool])


def test_cluster_centers_are_the_fitted_centres(spark, sf001):
    fitted = {(r.user_id, r.cluster, k, f, v) for r in jobs.kmeans_lloyd_per_listener(spark, sf001).collect()
              for k, (f, v) in enumerate(zip(FEATURES_12, r.center))}
    rows = jobs.cluster_centers(spark, sf001).collect()
    assert {(r.user_id, r.cluster, r.position, r.feature, r.value) for r in rows} == fitted and len(rows) == len(fitted)
    assert {r.distance_measure for r in rows} == {"euclidean"}
