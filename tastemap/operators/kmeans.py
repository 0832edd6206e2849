"""Euclidean k-means: a repeatable Lloyd trainer for all listeners at once, and MLlib's.

Both return a centres table ``(user_id, cluster, center ARRAY<DOUBLE>)`` that the
ranking operators take, so either trainer feeds the same downstream plan.

The Lloyd trainer adds up each cluster's rows as integers on a fixed grid, so centres do not
depend on the order of the rows, on partitioning, or on whether a listener's rows are fitted in
one task or in many. Heavy listeners are salted: their training rows are cut into groups, which stay
where they are. Each round sends the centres to every group, and only a group's sums come back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.kernels import lloyd_group, mean_of_sums, sum_group
from tastemap.session import materialize


#: How many times ``rows_per_task`` rows a group may have once every core has one. All centres are copied for every group.
FULLER = 5


def initial_centers(train: DataFrame, k_table: DataFrame) -> DataFrame:
    """The first K distinct vectors of each listener, in order of (id, seed_pos).

    ``train``: user_id, id, seed_pos, raw (the unscaled vector that decides
    distinctness) and vec (the vector clustered). ``k_table``: user_id, k_used.
    """
    firsts = (train.groupBy("user_id", "raw")
              .agg(F.min(F.struct("id", "seed_pos")).alias("first"), F.any_value("vec").alias("vec")))
    numbered = firsts.withColumn(
        "cluster", (F.row_number().over(Window.partitionBy("user_id").orderBy("first")) - 1).cast("int"))
    return (numbered.join(k_table.select("user_id", "k_used"), "user_id", "inner")
            .where(F.col("cluster") < F.col("k_used"))
            .select("user_id", "cluster", F.col("vec").alias("center")))


def lloyd_per_listener(spark: SparkSession, train: DataFrame, k_table: DataFrame, dims: int,
                       rounds: int = 20, decimals: int = 9, rows_per_task: int = 50_000,
                       group_rows: int = 50_000) -> DataFrame:
    """Lloyd's k-means for every listener at once, from :func:`initial_centers`.

    Each round assigns every training row to the nearest centre (distances rounded to
    ``decimals`` places, ties to the lower cluster) and moves each centre to the mean of
    its rows; a centre without rows stays. Stops early once no centre moves, since
    later rounds would repeat it. Returns user_id, cluster, center and size (rows
    assigned in the last round).

    Listeners with at most ``group_rows`` training rows are fitted in one grouped pass
    (all rounds inside one bounded group); heavier listeners run the distributed,
    salted rounds of :func:`lloyd_distributed`. Both give the same centres to the last bit.
    """
    train = train.select("user_id", "id", "seed_pos", "raw", "vec")
    sizes = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    ks = materialize(k_table.select("user_id", "k_used").join(sizes, "user_id", "inner"), "kmeans-sizes")
    small = ks.where(F.col("n_rows") <= group_rows).select("user_id", "k_used")
    # one heavy listener per group_rows rows at most, so their names fit a broadcast and light rows aren't shuffled for them
    heavy = ks.where(F.col("n_rows") > group_rows).select("user_id", "k_used")
    fitted = (train.join(F.broadcast(heavy.select("user_id")), "user_id", "left_anti").join(small, "user_id", "inner")
              .groupBy("user_id")
              .applyInPandas(lloyd_group(dims, rounds, decimals),
                             "user_id string, cluster int, center array<double>, size bigint"))
    if heavy.isEmpty():
        return fitted
    rows = materialize(train.join(F.broadcast(heavy.select("user_id")), "user_id", "left_semi"), "kmeans-train")
    rest = lloyd_distributed(spark, rows, heavy, dims, rounds, decimals, rows_per_task)
    return fitted.unionByName(rest)


def lloyd_distributed(spark: SparkSession, train: DataFrame, k_table: DataFrame, dims: int,
                      rounds: int = 20, decimals: int = 9, rows_per_task: int = 50_000) -> DataFrame:
    """Distributed Lloyd rounds: salted groups, a nearest-centre kernel, exact sums of each group."""
    groups, cores = F.count(F.lit(1)) / rows_per_task, spark.sparkContext.defaultParallelism
    salts = materialize(
        train.groupBy("user_id")
        .agg(F.greatest(F.lit(1), F.ceil(groups / FULLER), F.least(F.ceil(groups), F.lit(cores))).cast("int").alias("n_salts")),
        "kmeans-salts")
    points = materialize(
        train.join(salts, "user_id", "inner")
        .select("user_id", F.pmod(F.xxhash64("id", "seed_pos"), F.col("n_salts")).cast("int").alias("salt"), "vec"),
        "kmeans-points")
    # shuffled once for all rounds
    points = points.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "user_id", "salt").persist(StorageLevel.MEMORY_AND_DISK)
    centers = materialize(initial_centers(train, k_table).withColumn("size", F.lit(0).cast("bigint")),
                          "kmeans-centers")
    summed = "user_id string, cluster int, points bigint, coarse array<bigint>, fine array<bigint>"
    for _ in range(rounds):
        spread = (centers.join(salts, "user_id", "inner")
                  .select("user_id", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias("salt"),
                          "cluster", "center"))
        parts = (points.groupBy("user_id", "salt").cogroup(spread.groupBy("user_id", "salt"))
                 .applyInPandas(sum_group(dims, decimals), summed))
        sums = (parts.groupBy("user_id", "cluster")
                .agg(F.sum("points").alias("new_size"),
                     *[F.sum(F.col(name)[i]).cast("double").alias(f"{name}{i}") for i in range(dims) for name in ("coarse", "fine")]))
        mean = F.array(*[mean_of_sums(F.col("new_size"), F.col(f"coarse{i}"), F.col(f"fine{i}")) for i in range(dims)])
        updated = (centers.join(sums, ["user_id", "cluster"], "left")
                   .select("user_id", "cluster",
                           F.when(F.col("new_size").isNotNull(), mean).otherwise(F.col("center")).alias("center"),
                           F.coalesce("new_size", F.lit(0).cast("bigint")).alias("size"),
                           F.col("center").alias("previous")))
        centers = materialize(updated, "kmeans-centers")
        moved = centers.where(F.col("center") != F.col("previous")).limit(1).count()
        centers = centers.drop("previous")
        if moved == 0:
            break
    points.unpersist()
    return centers.select("user_id", "cluster", "center", "size")


def fit_mllib_kmeans(spark: SparkSession, vectors: DataFrame, k: int, seed: int, dims: int,
                     max_iter: int = 20, tol: float = 1e-4) -> DataFrame:
    """Randomly initialised Euclidean k-means (MLlib, k-means|| start) on a ``vec`` column.

    Returns ``(cluster, center)``. MLlib rejects k = 1, whose only centre is the mean;
    k = 0 gives no rows. MLlib may return fewer than k centres.
    """
    schema = "cluster int, center array<double>"
    if k <= 0:
        return spark.createDataFrame([], schema)
    if k == 1:
        return vectors.agg(F.array(*[F.avg(F.col("vec").getItem(i)) for i in range(dims)]).alias("center")) \
            .select(F.lit(0).alias("cluster"), "center")
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=max_iter, tol=tol) \
        .fit(vectors.select(array_to_vector("vec").alias("features")))
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, schema)
