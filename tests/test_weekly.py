"""The weekly run, the reports on clusters and picks, and where written tables go."""

import datetime as dt
import json

import pytest

from tastemap.operators import ranking as rk
from tastemap.plans import jobs
from tastemap.plans.inputs import Inputs
from tastemap.session import output_dir


def test_weekly_run(spark, sf001, tmp_path):
    day = dt.date(2026, 5, 4)
    rows = {r["user_id"]: r for r in jobs.weekly_playlists(spark, sf001, day, out_dir=str(tmp_path)).collect()}
    seen = Inputs(spark, sf001, share=True, run_date=day)
    seeds = {}
    for r in seen.seeds.collect():
        seeds.setdefault(r["user_id"], set()).add(r["id"])
    opted = {r["user_id"] for r in seen.table("listeners").where("weekly_opt_in").collect()}
    assert rows and set(rows) <= opted & set(seeds)
    assert any(r["track_ids"] for r in rows.values())
    for user, r in rows.items():
        assert len(set(r["track_ids"])) == len(r["track_ids"]) and not set(r["track_ids"]) & seeds[user]
    creates = spark.read.parquet(f"{tmp_path}/playlist_create_requests").collect()
    adds = {r["user_id"]: r["uris"] for r in spark.read.parquet(f"{tmp_path}/playlist_add_requests").collect()}
    assert {r["user_id"] for r in creates} == set(rows)
    assert {u: [x.rsplit(":", 1)[1] for x in uris] for u, uris in adds.items()} == {
        u: r["track_ids"] for u, r in rows.items() if r["track_ids"]}


def test_weekly_run_before_the_first_response(spark, sf001, tmp_path):
    assert jobs.weekly_playlists(spark, sf001, dt.date(2020, 1, 6), out_dir=str(tmp_path)).count() == 0


@pytest.mark.parametrize("job", [jobs.collect_seeds, jobs.seed_features, jobs.cluster_count, jobs.crawl_plan,
                                 jobs.listener_seed_profile])
def test_landing_is_not_read_again(spark, sf001, job):
    assert not [f for f in job(spark, sf001).inputFiles() if "api_responses" in f]


def test_rank_cluster(spark):
    scored = spark.range(1000).selectExpr("cast(id as string) id", "cast(id % 2 as int) cluster",
                                          "cast((id * 37) % 100 as double) distance")
    expected = sorted((float(i * 37 % 100), str(i)) for i in range(0, 1000, 2))
    every = rk.rank_cluster(scored, 0)
    assert "SinglePartition" not in every._jdf.queryExecution().executedPlan().toString()
    for got, want in ((every, expected), (rk.rank_cluster(scored, 0, 7), expected[:7])):
        assert [(r["pos"], r["distance"], r["id"]) for r in got.orderBy("pos").collect()] == [
            (n, *row) for n, row in enumerate(want, 1)]
    assert rk.rank_cluster(scored, 5).count() == 0


def test_cluster_profile(spark):
    rows = spark.createDataFrame([(0, 1.0), (0, 3.0), (2, 5.0)], "cluster int, tempo double")
    assert sorted(map(tuple, rk.cluster_profile(rows, ["tempo"]).collect())) == [(0, 2, 2.0), (2, 1, 5.0)]


def test_written_tables_outlive_the_session(spark, tmp_path):
    context, before = spark.sparkContext, spark.sparkContext.getCheckpointDir()
    output = spark.conf.get("spark.tastemap.output.dir")
    spark.conf.unset("spark.tastemap.output.dir")
    try:
        found = set()
        for _ in range(2):  # as a new session does, take the same setting again
            context.setCheckpointDir(str(tmp_path))
            found.add(output_dir(spark, "catalog"))
        assert len(found) == 1
    finally:
        spark.conf.set("spark.tastemap.output.dir", output)
        if before:
            context.setCheckpointDir(before)
