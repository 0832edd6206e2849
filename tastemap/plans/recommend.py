"""Weekly picks: standardise each listener's pool, cluster the seeds, pick candidates.

``recommend_all_listeners`` is the weekly job for every listener at once with the
repeatable Lloyd trainer. The single-listener plans fit MLlib's randomly initialised
k-means and return centres with their picks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.vectors import assemble, is_usable
from tastemap.operators.kmeans import fit_mllib_kmeans, lloyd_per_listener
from tastemap.operators.pool import listener_pool, pool_moments, standardise
from tastemap.operators.ranking import assign_clusters, top_n_per_cluster
from tastemap.operators.scoring import CellIndex, cell_index, cluster_members, nearest_seeds, nearest_tracks, standing
from tastemap.operators.seeds import cluster_count, hold_out_last_playlist, seed_feature_rows
from tastemap.operators.scaling import zero_safe_div, complete_rows, minmax_columns, with_stats, zscore_expr
from tastemap.schemas import FEATURES_12, FEATURES_13
from tastemap.session import materialize


def seed_training_rows(seed_rows: DataFrame, moments: DataFrame,
                       features: Sequence[str] = FEATURES_12) -> DataFrame:
    """Usable seed rows of every listener: raw vector and pool-standardised ``vec``."""
    rows = seed_rows.where(is_usable(features)).select("user_id", "id", "seed_pos", *features)
    # both vectors are made after the join, which then shuffles each feature once
    stats = moments.select("user_id", *[F.col(f"{s}__{f}") for f in features for s in ("mean", "stddev")])
    z = [zscore_expr(F.col(f), F.col(f"mean__{f}"), F.col(f"stddev__{f}")).alias(f) for f in features]
    raw = F.array(*[F.col(f).cast("double") for f in features]).alias("raw")
    return (rows.join(stats, "user_id").select("user_id", "id", "seed_pos", raw, *z)
            .select("user_id", "id", "seed_pos", "raw", assemble(features).alias("vec")))


def lloyd_centers(spark: SparkSession, seed_rows: DataFrame, moments: DataFrame, k_table: DataFrame,
                  features: Sequence[str] = FEATURES_12, rounds: int = 20) -> DataFrame:
    """Repeatable k-means of every listener's standardised seeds: user_id, cluster, center, size."""
    train = seed_training_rows(seed_rows, moments, features)
    return lloyd_per_listener(spark, train, k_table.where(F.col("k_used") > 0), len(features), rounds)


def _pool_stats(moments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pool mean and deviation of every listener as arrays."""
    return moments.select("user_id",
                          F.array(*[F.col(f"mean__{f}") for f in features]).alias("mean"),
                          F.array(*[F.col(f"stddev__{f}") for f in features]).alias("stddev"))


def recommend_all_listeners(spark: SparkSession, catalog: DataFrame, seed_rows: DataFrame, moments: DataFrame,
                            k_table: DataFrame, n: int = 2, features: Sequence[str] = FEATURES_12,
                            rounds: int = 20) -> DataFrame:
    """Weekly picks of every listener: the ``n`` candidates nearest each Lloyd centre.

    Returns user_id, cluster, rank, id and distance.
    """
    centers = lloyd_centers(spark, seed_rows, moments, k_table, features, rounds)
    return nearest_tracks(track_cells(catalog, features), centers, _pool_stats(moments, features), seed_rows, n)


def explain_picks(picks: DataFrame, catalog: DataFrame, seed_rows: DataFrame, moments: DataFrame,
                  features: Sequence[str] = FEATURES_12) -> DataFrame:
    """Add to each pick the listener's own seed that sounds most like it: because_id and seed_distance."""
    seeds = seed_training_rows(seed_rows, moments, features).select("user_id", "id", "vec").dropDuplicates(["user_id", "id"])
    rows = standardise(picks.select("user_id", "id").join(catalog, "id"), moments, FEATURES_13)
    found = nearest_seeds(rows.select("user_id", "id", assemble(features).alias("vec")), seeds, len(features))
    return picks.join(found.select("user_id", "id", F.col("nearest_id").alias("because_id"), F.col("distance").alias("seed_distance")), ["user_id", "id"])


def candidates_per_cluster(spark: SparkSession, catalog: DataFrame, seed_rows: DataFrame, moments: DataFrame,
                           k_table: DataFrame, features: Sequence[str] = FEATURES_12, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """How many candidates each Lloyd centre of every listener has (user_id, cluster, candidates), and the centres."""
    centers = materialize(lloyd_centers(spark, seed_rows, moments, k_table, features, rounds), "listener-centres")
    return cluster_members(track_cells(catalog, features), centers, _pool_stats(moments, features), seed_rows), centers


def track_cells(catalog: DataFrame, features: Sequence[str] = FEATURES_12) -> CellIndex:
    """The catalog's complete feature vectors, cut into cells."""
    return cell_index(catalog.where(is_usable(features)).select("id", assemble(features).alias("x")), len(features))


def evaluate_on_held_out(spark: SparkSession, catalog: DataFrame, seeds: DataFrame, metadata: DataFrame, lookups: DataFrame,
                         per_cluster: int = 10, n: int = 2, features: Sequence[str] = FEATURES_12) -> DataFrame:
    """Hide each listener's last playlist, fit the weekly model on the rest, and see where the hidden tracks come.

    Returns user_id, candidates, targets (hidden tracks among them), hits (targets that are picked) and
    mean_percentile (0 is best, about 0.5 is chance), for listeners with a centre and a target.
    """
    marked = materialize(hold_out_last_playlist(seeds), "held-out-seeds")
    kept = marked.where(~F.col("hidden"))
    targets = marked.where("hidden").select("user_id", "id").distinct().join(kept, ["user_id", "id"], "left_anti")
    rows = materialize(seed_feature_rows(kept, metadata, lookups), "kept-seed-rows")
    moments = materialize(pool_moments(catalog, rows, FEATURES_13), "kept-moments")
    centers = materialize(lloyd_centers(spark, rows, moments, cluster_count(kept, rows, per_cluster), features), "kept-centres")
    asked = (track_cells(catalog, features), centers, _pool_stats(moments, features), rows)
    hits = nearest_tracks(*asked, n).join(targets, ["user_id", "id"], "left_semi").groupBy("user_id").agg(F.count("*").alias("hits"))
    return (standing(*asked, targets).join(hits, "user_id", "left")
            .select("user_id", "candidates", "targets", F.coalesce("hits", F.lit(0).cast("bigint")).alias("hits"), "mean_percentile"))


# Single listener ---------------------------------------------------------------------

def pool_zscore(catalog: DataFrame, seed_rows_u: DataFrame, moments_u: DataFrame,
                features: Sequence[str] = FEATURES_13) -> DataFrame:
    """One listener's pool with every feature standardised over that pool."""
    pool = listener_pool(catalog, seed_rows_u, features)
    stats = moments_u.select(*[F.col(f"{s}__{f}") for f in features for s in ("mean", "stddev")])
    st = F.col("_st")
    return with_stats(pool, stats).select("id", "is_seed", "seed_pos", *[
        zscore_expr(F.col(f), st[f"mean__{f}"], st[f"stddev__{f}"]).alias(f) for f in features])


def vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``vec``, the features as a usable-or-null array."""
    return df.withColumn("vec", assemble(features))


def distinct_vector_count(df: DataFrame, vec: str = "vec") -> int:
    """Number of distinct non-null vectors (one small aggregate)."""
    return df.where(F.col(vec).isNotNull()).agg(F.count_distinct(vec)).first()[0]


def mllib_picks(spark: SparkSession, pool_z: DataFrame, k: int, seed: int, n: int,
                features: Sequence[str]) -> DataFrame:
    """Fit MLlib k-means on the pool's seed rows and keep the n nearest candidates per cluster.

    Returns cluster, rank, id, distance and center.
    """
    pool = vectors(pool_z, features)
    train = pool.where(F.col("is_seed") & F.col("vec").isNotNull())
    k_used = min(k, distinct_vector_count(train))
    centers = fit_mllib_kmeans(spark, train, k_used, seed, len(features))
    cands = pool.where(~F.col("is_seed") & F.col("vec").isNotNull()).select("id", "vec")
    scored = assign_clusters(cands, centers, len(features))
    picks = top_n_per_cluster(scored, n)
    return (picks.join(centers, "cluster", "inner")
            .select("cluster", F.col("rank").cast("int").alias("rank"), "id", "distance", "center"))


def label_with_mllib(spark: SparkSession, train: DataFrame, labelled: DataFrame, k: int, seed: int,
                     dims: int, keep: Sequence[str]) -> DataFrame:
    """Fit MLlib k-means on ``train.vec`` (K capped by distinct vectors) and label ``labelled``."""
    k_used = min(k, distinct_vector_count(train))
    centers = fit_mllib_kmeans(spark, train.select("vec"), k_used, seed, dims)
    scored = assign_clusters(labelled, centers, dims)
    return scored.join(centers, "cluster", "inner").select(*keep, "cluster", "center")


def segment_minmax(spark: SparkSession, appended: DataFrame, seed_ids: DataFrame, k: int = 4, seed: int = 1,
                   use_scaled: bool = True, features: Sequence[str] = FEATURES_13) -> DataFrame:
    """Label a listener's non-seed rows with clusters fitted on rows whose id is a seed id.

    ``appended``: catalog and seed rows together; complete rows are min-max scaled over
    all of them (``use_scaled=False`` clusters the raw values instead).
    """
    rows = complete_rows(appended, features)
    data = minmax_columns(rows, features) if use_scaled else rows
    data = data.withColumn("vec", F.array(*[F.col(f).cast("double") for f in features]))
    ids = seed_ids.select("id").where(F.col("id").isNotNull()).distinct()
    train = data.join(ids, "id", "left_semi")
    labelled = data.join(ids, "id", "left_anti").select("id", "vec")
    return label_with_mllib(spark, train, labelled, k, seed, len(features), ["id"])


def segment_separately_scaled(spark: SparkSession, sided: DataFrame, k: int = 4, seed: int = 1,
                              features: Sequence[str] = FEATURES_13) -> DataFrame:
    """Label every catalog-side row with clusters fitted on the seed side (each side in its own units)."""
    data = sided.withColumn("vec", F.array(*[F.col(f) for f in features]))
    train = data.where(F.col("side") == "seed")
    labelled = data.where(F.col("side") == "catalog").select("id", "vec")
    return label_with_mllib(spark, train, labelled, k, seed, len(features), ["id"])


def segment_pool(spark: SparkSession, pool: DataFrame, k: int = 4, seed: int = 1,
                 features: Sequence[str] = FEATURES_13) -> DataFrame:
    """Cluster a listener's whole pool, scaled to unit variance without centring, and label it."""
    rows = complete_rows(pool, features)
    dev = rows.agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f) for f in features])
    st = F.col("_st")
    data = with_stats(rows, dev).select("id", "seed_pos", "is_seed", F.array(*[
        zero_safe_div(F.col(f).cast("double"), st[f], F.col(f)) for f in features]).alias("vec"))
    return label_with_mllib(spark, data, data, k, seed, len(features), ["id", "seed_pos", "is_seed"])
