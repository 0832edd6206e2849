"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.blocks import written


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), every id on a link with the smallest id it can reach: (doc_id, component_id).

    Each round gives an id the smallest label among its neighbours, then the label of that
    label, so long chains shrink by half; it ends when no label changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = written(both.toDF("a", "b"), "links")
    labels = written(both.groupBy(F.col("a").alias("doc_id")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("doc_id", "b"), "b").groupBy(F.col("a").alias("doc_id")).agg(
            F.min("label").alias("near"))
        hooked = labels.join(near, "doc_id").select("doc_id", "label", F.least("label", "near").alias("lower"))
        of_label = labels.select(F.col("doc_id").alias("lower"), F.col("label").alias("root"))
        moved = written(hooked.join(of_label, "lower").select("doc_id", F.least("lower", "root").alias("next"), "label"), "labels")
        labels = moved.select("doc_id", F.col("next").alias("label"))
        if moved.where("next <> label").isEmpty():
            return labels.withColumnRenamed("label", "component_id")
