"""Column statistics and null profiles, each in a single aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import assemble


def _unpivot(wide: DataFrame, columns: Sequence[str], stats: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Turn ``<stat>__<column>`` columns into one row per column with a ``feature`` name."""
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), *[F.col(f"{s}__{c}").alias(s) for s in stats])
        for c in columns])
    return wide.select(*keys, F.inline(rows))


def feature_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null count, mean and sample standard deviation (null when n < 2).

    All columns are aggregated in one pass; integer columns are taken as doubles.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"mean__{c}"),
                 F.stddev_samp(x).alias(f"stddev__{c}")]
    return _unpivot(df.agg(*aggs), columns, ["n", "mean", "stddev"])


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``n_rows`` and ``<column>_null_count`` for each column. NaN is not null."""
    columns = list(columns or df.columns)
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"{c}_null_count") for c in columns])


def null_vector_count(vectors: DataFrame, vector_col: str = "features") -> DataFrame:
    """One row: rows, rows whose vector is null, and usable rows."""
    return (vectors.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(F.col(vector_col).isNull()).alias("null_vectors"))
            .withColumn("usable", F.col("n_rows") - F.col("null_vectors")))


def assemble_features(df: DataFrame, features: Sequence[str], id_col: str = "id",
                      out: str = "features") -> DataFrame:
    """``(id, features)`` with the features as an array of doubles in list order.

    The vector is null when any input is null or NaN; such rows are kept.
    """
    return df.select(id_col, assemble(features).alias(out))
