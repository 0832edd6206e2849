import pytest
from pyspark.sql import functions as F

from tastemap.operators import scaling as sc
from tastemap.operators.stats import feature_stats, null_profile


@pytest.fixture
def golden(spark):
    return spark.createDataFrame([("a", 1.0, 5.0), ("b", 2.0, 5.0), ("c", 3.0, 5.0)], "id string, x double, k double")


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_zscore_constant_becomes_zero(golden):
    out = sc.zscore_columns(golden, ["x", "k"])
    assert _by_id(out, "x") == pytest.approx({"a": -1.0, "b": 0.0, "c": 1.0})
    assert _by_id(out, "k") == {"a": 0.0, "b": 0.0, "c": 0.0}


def test_zscore_single_row_and_null(spark):
    df = spark.createDataFrame([("a", 4.0), ("b", None)], "id string, x double")
    assert _by_id(sc.zscore_columns(df, ["x"]), "x") == {"a": 0.0, "b": None}


def test_minmax(golden):
    out = sc.minmax_scale(golden, ["x", "k"])
    assert _by_id(out, "x") == pytest.approx({"a": 0.0, "b": 0.5, "c": 1.0})
    assert _by_id(out, "k") == {"a": 0.5, "b": 0.5, "c": 0.5}


def test_unit_variance_not_centred(golden):
    out = sc.unit_variance_scale(golden, ["x", "k"])
    assert _by_id(out, "x") == pytest.approx({"a": 1.0, "b": 2.0, "c": 3.0})
    assert _by_id(out, "k") == {"a": 0.0, "b": 0.0, "c": 0.0}


def test_unit_variance_by_side(spark):
    df = spark.createDataFrame([("s", "a", 1.0), ("s", "b", 3.0), ("c", "a", 2.0), ("c", "b", 6.0)],
                               "side string, id string, x double")
    out = {(r["side"], r["id"]): r["x"] for r in sc.unit_variance_scale_by(df, ["x"], "side").collect()}
    s_dev, c_dev = 2 ** 0.5, 8 ** 0.5
    assert out == pytest.approx({("s", "a"): 1 / s_dev, ("s", "b"): 3 / s_dev, ("c", "a"): 2 / c_dev, ("c", "b"): 6 / c_dev})


def test_feature_stats_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 3, 2.0), ("c", None, float("nan"))], "id string, p bigint, q double")
    stats = {r["feature"]: r for r in feature_stats(df, ["p", "q"]).collect()}
    assert stats["p"]["n"] == 2 and stats["p"]["mean"] == 2.0 and stats["p"]["stddev"] == pytest.approx(2 ** 0.5)
    prof = null_profile(df, ["id", "p", "q"]).first()
    assert (prof["n_rows"], prof["p_null_count"], prof["q_null_count"]) == (3, 1, 1)
    assert F is not None
