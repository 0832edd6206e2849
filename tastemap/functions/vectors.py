"""Feature vectors and Euclidean distances as plain Spark expressions.

Vectors are ``ARRAY<DOUBLE>`` columns. Distances over a fixed dimension are unrolled
into one arithmetic expression (code-generated); distances to a per-row list of centres
use higher-order functions, which stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable(columns: Sequence[str]) -> Column:
    """True when every column is non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return cond


def assemble(columns: Sequence[str]) -> Column:
    """Array of the columns as doubles, in list order; null if any value is null or NaN."""
    return F.when(is_usable(columns), F.array(*[F.col(c).cast("double") for c in columns]))


def squared_distance(vector, center, dims: int) -> Column:
    """Sum of squared element differences of two arrays of length ``dims``, unrolled."""
    v, c = _col(vector), _col(center)
    total = None
    for i in range(dims):
        d = v.getItem(i) - c.getItem(i)
        total = d * d if total is None else total + d * d
    return total


def distance(vector, center, dims: int) -> Column:
    """Euclidean distance (not squared) between two arrays of length ``dims``."""
    return F.sqrt(squared_distance(vector, center, dims))


def nearest_center(vector, centers, dims: int, decimals: int = 9) -> Column:
    """Nearest of a list of centres as ``struct(distance, cluster)``.

    ``centers`` is an ``ARRAY<STRUCT<cluster INT, center ARRAY<DOUBLE>>>``. Each squared
    distance is computed once; distances are compared after rounding to ``decimals``
    places, so near-equal distances go to the lower cluster index independent of
    summation order. The returned distance is the unrounded one.

    Meant for short, literal centre lists. Catalyst may inline the expression behind
    ``vector`` into the lambda, re-evaluating it per centre, so score many centres
    with the kernels in :mod:`tastemap.functions.kernels` instead.
    """
    v = _col(vector)
    squared = F.transform(
        _col(centers),
        lambda c: F.struct(squared_distance(v, c["center"], dims).alias("sq"), c["cluster"].alias("cluster")))
    best = F.array_min(F.transform(
        squared,
        lambda s: F.struct(F.round(F.sqrt(s["sq"]), decimals).alias("key"), s["cluster"].alias("cluster"),
                           F.sqrt(s["sq"]).alias("distance"))))
    return F.struct(best["distance"].alias("distance"), best["cluster"].alias("cluster"))
