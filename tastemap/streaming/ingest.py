"""Continuous ingestion of landed API responses with Structured Streaming.

Two streaming queries read the landing folder:

* the *state* query de-duplicates response ids (stateful ``dropDuplicates``, no
  watermark, so no row is ever dropped for landing late) and keeps, per request, the
  current valid response (latest ``fetched_at``, ties to the larger ``response_id``),
  the latest fetch and the number of distinct fetches, in update mode. Each
  micro-batch upserts the changed requests into a request-state table partitioned by a
  hash bucket of the request key, rewriting only the touched buckets, and then
  rebuilds the typed tables from that state;
* the *quarantine* query writes each micro-batch's unusable responses to its own
  ``batch_id`` partition, so a replayed batch overwrites rather than duplicates.

Progress lives in the checkpoint locations, so a restart after a stop resumes without
losing or repeating rows; aggregation by ``max`` and de-duplication make replays
idempotent. Whatever order rows land in, the final state equals the batch ingestion
of the same rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.schemas import API_RESPONSES
from tastemap.session import materialize
from tastemap.sources import bodies
from tastemap.sources import responses as resp
from tastemap.sources.sinks import write_partitions, write_table

KEY = ["kind", "endpoint", "offset", "ids"]
TYPED = {
    "user_playlists": bodies.user_playlists,
    "playlist_tracks": bodies.playlist_tracks,
    "track_metadata": bodies.track_metadata,
    "seed_audio_features": bodies.seed_audio_features,
}


def request_state_stream(stream: DataFrame) -> DataFrame:
    """Per-request state of a stream of landed responses (update mode)."""
    keyed = resp.with_request_key(stream).dropDuplicates(["response_id"])
    current = F.max(F.when(F.col("reason").isNull(),
                           F.struct("fetched_at", "response_id", "user_id", "body"))).alias("current")
    latest = F.max(F.struct("fetched_at", "response_id", "status")).alias("latest")
    return keyed.groupBy(*KEY).agg(current, latest, F.count(F.lit(1)).alias("n_fetches"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in KEY]), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_states(out_dir: str, buckets: int):
    """``foreachBatch`` function: merge changed request states and refresh the typed tables."""
    state_path = os.path.join(out_dir, "request_states")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = materialize(
            batch.select(*KEY, "current", F.col("latest.status").alias("last_status"),
                         F.col("latest").alias("latest"), "n_fetches").withColumn("bucket", _bucket(buckets)),
            f"stream-changed-{batch_id}")
        existing = _read(spark, state_path)
        merged = changed
        if existing is not None:
            touched = changed.select("bucket").distinct()
            kept = existing.join(touched, "bucket", "left_semi")
            cond = [kept[c].eqNullSafe(changed[c]) for c in KEY]
            kept = kept.join(changed.select(*KEY), cond, "left_anti")
            merged = materialize(kept.unionByName(changed), f"stream-states-{batch_id}")
        write_partitions(merged, state_path, ["bucket"])
        current = resp.current_responses(spark.read.parquet(state_path))
        for name, build in TYPED.items():
            write_table(build(current), os.path.join(out_dir, name))
    return run


def quarantine_batches(out_dir: str):
    """``foreachBatch`` function: write a micro-batch's unusable responses to its own partition."""
    path = os.path.join(out_dir, "quarantine")

    def run(batch: DataFrame, batch_id: int) -> None:
        bad = (resp.with_request_key(batch).where(F.col("reason").isNotNull())
               .select("response_id", "endpoint", "status", "reason")
               .dropDuplicates(["response_id"])
               .withColumn("batch_id", F.lit(batch_id)))
        write_partitions(bad, path, ["batch_id"])
    return run


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table with each response id once."""
    q = _read(spark, os.path.join(out_dir, "quarantine"))
    if q is None:
        return spark.createDataFrame([], "response_id bigint, endpoint string, status int, reason string")
    return q.dropDuplicates(["response_id"]).select("response_id", "endpoint", "status", "reason")


def read_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current response of every request, as the batch ingestion returns it."""
    states = spark.read.parquet(os.path.join(out_dir, "request_states"))
    return resp.current_responses(states).select(*resp.INGEST_COLUMNS)


def start_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str, buckets: int = 64,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the state and quarantine queries on a landing folder or glob; returns both handles."""
    reader = spark.readStream.schema(API_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    states = (request_state_stream(stream).writeStream.outputMode("update")
              .foreachBatch(upsert_states(out_dir, buckets))
              .option("checkpointLocation", os.path.join(checkpoint, "states"))
              .trigger(**trigger).start())
    quarantine = (stream.writeStream.foreachBatch(quarantine_batches(out_dir))
                  .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
                  .trigger(**trigger).start())
    return states, quarantine


def ingest_available(spark: SparkSession, source: str, out_dir: str, checkpoint: str, buckets: int = 64,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far (then stop) and return the current responses."""
    for query in start_ingest(spark, source, out_dir, checkpoint, buckets, max_files_per_trigger):
        query.awaitTermination()
    return read_current(spark, out_dir)
