"""Watch the crawl as it lands: how many responses of each hour and kind could be used.

A streaming query counts every response once and keeps the counts of an hour open for good, so
a response that lands days late still corrects the hour it was fetched in. Changed counts replace
those in a table that is partitioned by day. A count is always written whole, so a micro-batch that
runs again after a failure changes nothing.

The query remembers the id of every response. For a long-lived landing, keep this state in
RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.schemas import API_RESPONSES
from tastemap.session import materialize
from tastemap.sources import responses as resp
from tastemap.sources.sinks import write_partitions

KEY = ["hour", "kind"]
SCHEMA = "hour timestamp, kind string, responses bigint, usable bigint, rate_limited bigint, http_errors bigint, bad_bodies bigint"


def crawl_health(responses: DataFrame) -> DataFrame:
    """Counts per hour of fetching (UTC) and kind of request, for landed rows as a table or as a stream.

    A response counts once, however often it was delivered. ``rate_limited`` are those with status
    429, ``http_errors`` those with another status than 200, ``bad_bodies`` those of status 200 whose
    body can't be used, and ``usable`` the rest.
    """
    status = F.col("status")
    outcome = (F.when(status == 429, "rate_limited").when(status != 200, "http_errors")
               .when(F.col("reason").isNotNull(), "bad_bodies").otherwise("usable"))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("fetched_at") / F.lit(3_600_000_000)) * 3600)
    rows = (resp.with_request_key(responses).where(F.col("kind").isNotNull())
            .select("response_id", hour.alias("hour"), "kind", outcome.alias("outcome")).dropDuplicates(["response_id"]))
    return rows.groupBy(*KEY).agg(F.count("*").alias("responses"), *[
        F.count_if(F.col("outcome") == name).alias(name) for name in ("usable", "rate_limited", "http_errors", "bad_bodies")])


def _replace_counts(path: str):
    """``foreachBatch`` function: put changed counts in place of earlier ones, rewriting the days that they lie in."""
    def run(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch.withColumn("day", F.date_format("hour", "yyyy-MM-dd")), f"health-{batch_id}")
        days = [r.day for r in changed.select("day").distinct().collect()]  # the days of one micro-batch
        if days:
            before = read_health(batch.sparkSession, path, with_day=True).where(F.col("day").isin(days))
            kept = before.join(changed.select(*KEY), KEY, "left_anti").select(changed.columns)
            write_partitions(materialize(kept.unionByName(changed), f"health-merged-{batch_id}"), path, ["day"])
    return run


def read_health(spark: SparkSession, path: str, with_day: bool = False) -> DataFrame:
    """The counts written so far; none before the first micro-batch."""
    try:
        rows = spark.read.schema(SCHEMA + ", day string").parquet(path)
    except AnalysisException:
        rows = spark.createDataFrame([], SCHEMA + ", day string")
    return rows if with_day else rows.drop("day")


def watch_crawl(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None,
                available_now: bool = True):
    """Start counting what lands at ``source``, a folder or glob; returns the streaming query.

    Counts and progress are kept under ``out_dir``, so a restart neither loses nor repeats responses.
    """
    reader = spark.readStream.schema(API_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (crawl_health(reader.parquet(source)).writeStream.outputMode("update")
            .foreachBatch(_replace_counts(os.path.join(out_dir, "health")))
            .option("checkpointLocation", os.path.join(out_dir, "progress"))
            .trigger(**({"availableNow": True} if available_now else {"processingTime": "1 minute"})).start())
