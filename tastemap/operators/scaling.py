"""Feature scaling: z-scores, min-max and unit variance.

Whole-table statistics are computed by one aggregation and attached as a scalar
subquery (``DataFrame.scalar``), so the scaled projection needs no join and no action
on the driver. Grouped statistics (per side, per listener) are joined on their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import is_usable


def zero_safe_div(num: Column, den: Column, x: Column) -> Column:
    """``num / den`` as double; 0.0 for a non-null ``x`` when ``den`` is 0 or null."""
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(den.isNull() | (den == 0), F.lit(0.0)) \
        .otherwise(num / den)


def zscore_expr(x: Column, mean: Column, stddev: Column) -> Column:
    """``(x - mean) / stddev``; null stays null; 0.0 for non-null x when stddev is 0 or null."""
    xd = x.cast("double")
    return zero_safe_div(xd - mean, stddev, xd)


def with_stats(df: DataFrame, stats: DataFrame, name: str = "_st") -> DataFrame:
    """Attach a one-row aggregate of ``df`` (or any table) as a struct column ``name``.

    The aggregate runs once as a scalar subquery and is inlined into every row, so no
    join is planned; it is attached exactly once so the plan holds a single subquery.
    """
    return df.withColumn(name, stats.select(F.struct(*stats.columns).alias(name)).scalar())


def zscore_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardise columns in place with their mean and sample deviation over ``df``.

    Nulls are ignored by the statistics and stay null. A constant column, or one with a
    single value, becomes 0.0 wherever it is not null.
    """
    stats = df.agg(*[F.struct(F.avg(F.col(c).cast("double")).alias("m"),
                              F.stddev_samp(F.col(c).cast("double")).alias("s")).alias(c)
                     for c in columns])
    out = with_stats(df, stats)
    st = F.col("_st")
    return out.select(*[zscore_expr(F.col(c), st[c]["m"], st[c]["s"]).alias(c) if c in columns else F.col(c)
                        for c in df.columns])


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose columns are all non-null and not NaN."""
    return df.where(is_usable(columns))


def minmax_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Min-max scale columns in place over ``rows``; a constant column becomes 0.5."""
    stats = rows.agg(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                                F.max(F.col(c).cast("double")).alias("hi")).alias(c)
                       for c in columns])
    st = F.col("_st")

    def scaled(c):
        lo, hi, x = st[c]["lo"], st[c]["hi"], F.col(c).cast("double")
        return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo)).alias(c)
    return with_stats(rows, stats).select(*[scaled(c) if c in columns else F.col(c) for c in rows.columns])


def minmax_scale(df: DataFrame, columns: Sequence[str], id_col: str = "id") -> DataFrame:
    """Scale complete rows to [0, 1] per column; a constant column becomes 0.5.

    Rows with a null or NaN among ``columns`` are left out, as a vector assembler would.
    """
    return minmax_columns(complete_rows(df, columns), columns).select(id_col, *columns)


def unit_variance_scale(df: DataFrame, columns: Sequence[str], id_col: str = "id") -> DataFrame:
    """Divide each column of the complete rows by its sample deviation, without centring.

    A column whose deviation is 0 or undefined (one row) becomes 0.0.
    """
    rows = complete_rows(df, columns)
    stats = rows.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in columns])
    st = F.col("_st")
    return with_stats(rows, stats).select(id_col, *[
        zero_safe_div(F.col(c).cast("double"), st[c], F.col(c)).alias(c) for c in columns])


def unit_variance_scale_by(df: DataFrame, columns: Sequence[str], by: str,
                           keep: Sequence[str] = ("id",)) -> DataFrame:
    """:func:`unit_variance_scale` fitted separately within each value of ``by``.

    The per-group deviations are one row per group, joined back on ``by``.
    """
    rows = complete_rows(df, columns)
    dev = rows.groupBy(by).agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s__{c}") for c in columns])
    return (rows.join(dev, by, "inner")
            .select(by, *keep, *[
                zero_safe_div(F.col(c).cast("double"), F.col(f"s__{c}"), F.col(c)).alias(c)
                for c in columns]))
