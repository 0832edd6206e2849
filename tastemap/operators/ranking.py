"""Assignment to centres, distances and top-n picks per cluster.

One model's centres are broadcast and compared with batches of rows by a vectorised kernel.
Top-n per cluster is a ``row_number`` filter, which Spark turns into a group limit applied
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.session import materialize


def assign_clusters(points: DataFrame, centers: DataFrame, dims: int, vec: str = "vec",
                    decimals: int = 9, centers_at_once: int = 500_000) -> DataFrame:
    """Add ``cluster``, ``distance`` (to the own centre) and ``distance_to_first`` (to the first centre).

    ``centers`` is one model's ``(cluster, center)`` rows. They are broadcast in chunks of at most
    ``centers_at_once``, and every partition of ``points`` is compared with one chunk after the other
    by a vectorised kernel. Ties within ``decimals`` places go to the lower cluster. Rows with a null
    vector are not assigned, and without centres none is.
    """
    import numpy as np

    from tastemap.functions.kernels import assign_batches

    spark = points.sparkSession
    centers = materialize(centers.select("cluster", "center"), "model-centers")
    given = points.where(F.col(vec).isNotNull())
    found = given.select("*", F.lit(None).cast("int").alias("cluster"), *[
        F.lit(None).cast("double").alias(c) for c in ("distance", "distance_to_first")])
    size, last = centers.agg(F.count("*"), F.max("cluster")).first()
    if not size:
        return found.limit(0)
    for start in range(0, last + 1, centers_at_once):
        rows = centers.where(F.col("cluster").between(start, start + centers_at_once - 1)).orderBy("cluster").collect()
        if rows:
            model = spark.sparkContext.broadcast((np.array([r["cluster"] for r in rows], dtype=np.int32),
                                                  np.array([r["center"] for r in rows], dtype=float).reshape(-1, dims)))
            found = found.mapInPandas(assign_batches(model, dims, vec, decimals), found.schema)
    return found


def top_n_per_cluster(scored: DataFrame, n: int = 2, keys: Sequence[str] = (),
                      order_col: str = "distance") -> DataFrame:
    """Keep the ``n`` rows with the smallest ``order_col`` per (keys, cluster); ties by id.

    Adds ``rank`` from 1. A cluster with fewer rows keeps fewer, with no backfill.
    """
    w = Window.partitionBy(*keys, "cluster").orderBy(F.col(order_col), F.col("id"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def rank_cluster(scored: DataFrame, cluster: int, limit: int | None = None) -> DataFrame:
    """One cluster's members by ascending distance (ties by id), numbered ``pos`` from 1.

    With a ``limit`` only that many rows meet in one task. Without one, the members are cut
    into ranges of distance, numbered within each, and moved up by the sizes of the ranges before.
    """
    members = scored.where(F.col("cluster") == cluster).select("id", "distance")
    if limit is not None:
        ranked = members.orderBy("distance", "id").limit(limit).withColumn("before", F.lit(0)).withColumn("part", F.lit(0))
    else:
        cut = materialize(members.repartitionByRange("distance", "id").withColumn("part", F.spark_partition_id()),
                          "cluster-ranges")
        starts, total = [], 0
        for part, size in sorted(map(tuple, cut.groupBy("part").count().collect())):
            starts.append((part, total))
            total += size
        ranked = cut.join(F.broadcast(cut.sparkSession.createDataFrame(starts, "part int, before long")), "part")
    place = F.row_number().over(Window.partitionBy("part").orderBy("distance", "id"))
    return ranked.select((F.col("before") + place).cast("int").alias("pos"), "id", "distance")


def cluster_profile(assigned: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per cluster with members: ``size`` and ``mean_<feature>`` of the members' values."""
    return (assigned.groupBy(*keys, "cluster")
            .agg(F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f"mean_{f}") for f in features]))


def candidate_cluster_sizes(counts: DataFrame, centers: DataFrame) -> DataFrame:
    """Per (user_id, cluster) of the centres: candidates assigned (0 allowed) and seeds.

    ``counts``: (user_id, cluster, candidates) for clusters with candidates.
    """
    return (centers.select("user_id", "cluster", F.col("size").alias("seeds"))
            .join(counts, ["user_id", "cluster"], "left")
            .select("user_id", "cluster", F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"),
                    "seeds"))


def playlist_order(picks: DataFrame) -> DataFrame:
    """Number each listener's picks from 0 by cluster, then rank: the playlist order."""
    w = Window.partitionBy("user_id").orderBy("cluster", "rank")
    return picks.select("user_id", (F.row_number().over(w) - 1).cast("int").alias("list_pos"),
                        "cluster", "rank", "id")
