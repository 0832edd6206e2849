"""A listener's pool: the catalog with the listener's seed rows in place of their catalog rows.

Per-listener pool statistics never copy the catalog per listener. The catalog's moments
are computed once; for each listener the moments of the catalog rows their seeds
replace are taken out and the moments of their seed rows are added. Moments are sums of
deviations from the catalog mean, kept as integers on a fixed grid, so the result is the
same for any partitioning and any order of summation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.operators.scaling import zscore_expr
from tastemap.session import materialize
from tastemap.schemas import FEATURES_13

# A value is added up as two integers, in units of 2**-16 and 2**-48. Sums of two thousand million values
# of up to 2**16, squared deviations included, fit.
_COARSE, _FINE = 2.0 ** 16, 2.0 ** 32


def listener_pool(catalog: DataFrame, seed_rows: DataFrame, features: Sequence[str] = FEATURES_13) -> DataFrame:
    """Catalog rows whose id is not a seed id, plus every seed row (``is_seed``).

    Works for one listener or many: with a ``user_id`` column in ``seed_rows`` the
    catalog part is produced per listener. Columns are matched by name. A null seed id
    never removes a catalog row.
    """
    cat = catalog.select("id", F.lit(False).alias("is_seed"), F.lit(None).cast("int").alias("seed_pos"), *features)
    seeds = seed_rows.select("id", F.lit(True).alias("is_seed"), "seed_pos", *features)
    seed_ids = seed_rows.select("id").where(F.col("id").isNotNull()).distinct()
    return cat.join(seed_ids, "id", "left_anti").unionByName(seeds)


def candidate_rows(catalog: DataFrame, seeds: DataFrame) -> DataFrame:
    """Ids of catalog tracks that are not among the listener's seeds."""
    return catalog.select("id").join(seeds.select("id").where(F.col("id").isNotNull()), "id", "left_anti")


def append_seed_tracks(enriched: DataFrame, seed_rows: DataFrame, features: Sequence[str] = FEATURES_13) -> DataFrame:
    """All enriched catalog rows (source 'catalog') followed by all seed rows (source 'seed').

    Nothing is removed: a seed id in the catalog appears once per seed row and once
    from the catalog.
    """
    cat = enriched.select(F.lit("catalog").alias("source"), "id", F.lit(None).cast("int").alias("seed_pos"), *features)
    seeds = seed_rows.select(F.lit("seed").alias("source"), "id", "seed_pos", *features)
    return cat.unionByName(seeds)


def _values(df: DataFrame, features: Sequence[str], *keys: Column) -> DataFrame:
    """One row per row and feature of ``df``: the keys, the feature's position ``f`` and its value ``x``."""
    return df.select(*keys, F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("f", "x"))


def _exact_sum(x: Column, sign: Column, name: str) -> list[Column]:
    """The sum of ``sign * x`` as two integers, in coarse and in fine units."""
    coarse = F.floor(x * _COARSE)
    fine = F.floor((x * _COARSE - coarse) * _FINE + 0.5)
    return [F.coalesce(F.sum(sign * part), F.lit(0)).alias(f"{name}{k}") for k, part in enumerate((coarse, fine))]


def _moments(values: DataFrame, means: Sequence[float], sign: Column, *keys: str) -> DataFrame:
    """Per key and feature: number of values, and exact sums of their deviations from ``means`` and of the squares of these."""
    d = F.col("x") - F.array(*[F.lit(m) for m in means])[F.col("f")]
    return values.groupBy(*keys, "f").agg(F.coalesce(F.sum(F.when(F.col("x").isNotNull(), sign)), F.lit(0)).alias("n"),
                                          *_exact_sum(d, sign, "d"), *_exact_sum(d * d, sign, "q"))


def pool_moments(catalog: DataFrame, seed_rows: DataFrame, features: Sequence[str] = FEATURES_13, stored: bool = False) -> DataFrame:
    """Per listener and feature: n, mean and sample deviation over the listener's pool.

    Wide result, one row per listener with a seed row: ``n__f``, ``mean__f``,
    ``stddev__f``. Seed repeats count each time; nulls are ignored; the deviation is
    null when n < 2. The catalog's feature columns are written once to the checkpoint
    folder (an action), since its mean, its moments and the replaced rows all read them;
    ``stored`` says that the catalog is a written table already.
    """
    catalog = catalog.select("id", *features)
    catalog = catalog if stored else materialize(catalog, "pool-catalog")
    one, zeros = F.lit(1), [0.0] * len(features)
    first = {r["f"]: r for r in _moments(_values(catalog, features), zeros, one).collect()}  # one row per feature
    means = [(first[k]["d0"] / _COARSE + first[k]["d1"] / _COARSE / _FINE) / first[k]["n"] if k in first and first[k]["n"] else 0.0
             for k in range(len(features))]
    whole = {r["f"]: r for r in _moments(_values(catalog, features), means, one).collect()}
    seed_ids = seed_rows.select("user_id", "id").where(F.col("id").isNotNull()).repartition("id").distinct()  # one shuffle, for the join too
    changed = (_values(seed_rows, features, F.col("user_id"), F.lit(1).alias("sign"))
               .unionByName(_values(catalog.join(seed_ids, "id"), features, F.col("user_id"), F.lit(-1).alias("sign"))))
    found = _moments(changed, means, F.col("sign"), "user_id")

    def of_pool(name: str) -> Column:
        return F.col(name) + F.array(*[F.lit(whole[k][name] if k in whole else 0).cast("long") for k in range(len(features))])[F.col("f")]

    n = of_pool("n")
    d, q = (of_pool(f"{s}0") / _COARSE + of_pool(f"{s}1") / _COARSE / _FINE for s in "dq")
    found = found.select("user_id", "f", n.alias("n"), d.alias("d"), q.alias("q"))
    mean = F.when(F.col("n") > 0, F.array(*[F.lit(m) for m in means])[F.col("f")] + F.col("d") / F.col("n"))
    left = F.greatest(F.col("q") - F.col("d") * F.col("d") / F.col("n"), F.lit(0.0))
    stats = found.select("user_id", "f", "n", mean.alias("mean"), F.when(F.col("n") > 1, F.sqrt(left / (F.col("n") - 1))).alias("stddev"))
    return stats.groupBy("user_id").agg(*[F.max(F.when(F.col("f") == k, F.col(s))).alias(f"{s}__{f}")
                                          for k, f in enumerate(features) for s in ("n", "mean", "stddev")])


def pool_feature_stats(moments: DataFrame, features: Sequence[str] = FEATURES_13) -> DataFrame:
    """One row per (user_id, feature) with n, mean and stddev from :func:`pool_moments`."""
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n__{f}").alias("n"),
                              F.col(f"mean__{f}").alias("mean"), F.col(f"stddev__{f}").alias("stddev"))
                     for f in features])
    return moments.select("user_id", F.inline(rows))


def standardise(df: DataFrame, moments: DataFrame, features: Sequence[str] = FEATURES_13) -> DataFrame:
    """Z-score ``features`` of rows keyed by ``user_id`` with that listener's pool moments."""
    stats = moments.select("user_id", *[F.col(f"{s}__{f}") for f in features for s in ("mean", "stddev")])
    joined = df.join(stats, "user_id", "inner")
    keep = [c for c in df.columns if c not in features]
    return joined.select(*keep, *[
        zscore_expr(F.col(f), F.col(f"mean__{f}"), F.col(f"stddev__{f}")).alias(f) for f in features])
