import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tastemap.sources import responses as resp
from tastemap.sources.tables import read_table
from tastemap.streaming.health import crawl_health, read_health, watch_crawl
from tastemap.streaming.ingest import ingest_available, read_quarantine


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_with_restart(spark, sf001):
    landed = read_table(spark, sf001, "api_responses")
    landing = tempfile.mkdtemp(prefix="landing-")
    # Land the rows in three files, in landing order, as a crawler would.
    ordered = landed.withColumn("part", F.ntile(3).over(Window.orderBy("landed_at", "response_id")))
    for p in (1, 2, 3):
        ordered.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(landing, f"batch{p}"))
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    expected = _rows(resp.current_responses(resp.request_states(landed)).select(*resp.INGEST_COLUMNS))
    # First run sees only the first two files; the restart picks up the third.
    first = tempfile.mkdtemp(prefix="landing-first-")
    for p in (1, 2):
        os.symlink(os.path.join(landing, f"batch{p}"), os.path.join(first, f"batch{p}"))
    ingest_available(spark, os.path.join(first, "batch*"), out, ckpt, buckets=8, max_files_per_trigger=1)
    os.symlink(os.path.join(landing, "batch3"), os.path.join(first, "batch3"))
    got = ingest_available(spark, os.path.join(first, "batch*"), out, ckpt, buckets=8, max_files_per_trigger=1)
    assert _rows(got) == expected
    bad = _rows(read_quarantine(spark, out))
    assert bad == _rows(resp.quarantine_bad_responses(landed))


def test_crawl_health_corrects_hours_and_survives_restarts(spark, sf001):
    landed = read_table(spark, sf001, "api_responses")
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="health-")
    # every third response lands last, whatever hour it was fetched in, and the first file lands twice
    parts = [landed.where(F.pmod("response_id", F.lit(3)) == k) for k in (0, 1, 2)]
    for name, rows in (("a", parts[0]), ("b", parts[1]), ("c", parts[0]), ("d", parts[2])):
        rows.coalesce(1).write.parquet(os.path.join(landing, name))
        watch_crawl(spark, os.path.join(landing, "*"), out, max_files_per_trigger=1).awaitTermination()
    found = _rows(read_health(spark, os.path.join(out, "health")))
    assert found == _rows(crawl_health(landed)) and len(found) > 10
    bad = {r.response_id: r.reason for r in resp.quarantine_bad_responses(landed).collect()}
    ids = {r.response_id: r.status for r in landed.select("response_id", "status").collect()}
    totals = [sum(r[k] for r in found) for k in range(2, 7)]
    assert totals == [len(ids), len(ids) - len(bad), sum(s == 429 for s in ids.values()),
                      sum(s not in (200, 429) for s in ids.values()), sum(r != "http_status" for r in bad.values())]


def test_first_states_are_written_once_before_their_table(spark, sf001, monkeypatch):
    """Without earlier states there is nothing to merge, so the changed states are not copied."""
    from tastemap.streaming import ingest
    names, write = [], ingest.materialize
    monkeypatch.setattr(ingest, "materialize", lambda df, name: (names.append(name), write(df, name))[1])
    rows = read_table(spark, sf001, "api_responses").limit(50)
    landed = tempfile.mkdtemp(prefix="landing-")
    rows.coalesce(1).write.parquet(os.path.join(landed, "batch"))
    ingest_available(spark, os.path.join(landed, "*"), tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-"), buckets=2)
    assert names == ["stream-changed-0"]
