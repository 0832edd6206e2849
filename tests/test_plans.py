"""Physical-plan properties that matter at scale."""

from pyspark.sql import functions as F

from tastemap.operators.ranking import top_n_per_cluster
from tastemap.plans.inputs import Inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_trims_before_the_shuffle(spark):
    scored = spark.range(1000).select((F.col("id") % 7).cast("int").alias("cluster"), F.col("id").cast("string").alias("id"),
                                      F.rand(1).alias("distance"), F.lit("u").alias("user_id"))
    plan = _plan(top_n_per_cluster(scored, 2, keys=["user_id"]))
    assert "WindowGroupLimit" in plan


def test_catalog_scan_prunes_columns_and_no_python_rows(spark, sf001):
    plan = _plan(Inputs(spark, sf001, reuse=False).catalog)
    assert "BatchEvalPython" not in plan
    assert "ReadSchema: struct<id:string,popularity:bigint,updated_at:timestamp>" in plan


def test_current_responses_are_one_grouped_aggregate(spark, sf001):
    plan = _plan(Inputs(spark, sf001, reuse=False).current)
    assert "HashAggregate" in plan or "SortAggregate" in plan or "ObjectHashAggregate" in plan
    assert "Window" not in plan
