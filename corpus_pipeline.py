"""Turn a crawl's documents into packed training sequences.

``run(spark, data_dir)`` applies the stages in order to ``documents`` of a data folder. Each stage
takes (spark, docs, data_dir) and returns what it keeps; its result is written as a table in the
shared folder before the next stage reads it, so a lost executor costs one stage's work at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.blocks import table, written
from tastemap.llm.decontaminate import benchmark_overlap
from tastemap.llm.jaccard_join import similar_documents
from tastemap.llm.packing import packed
from tastemap.llm.substring_dedup import without_repeats
from tastemap.llm.toxicity import fit_on_labels, toxic_spans


def _as_given(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from an operator's result that carries them."""
    return found.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    tagger = fit_on_labels(docs, table(spark, data_dir, "labels"))
    return _as_given(toxic_spans(docs, tagger, carry=True).where("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep of each class of near-duplicates (five-word shingles, similarity of 0.8) the document with the smallest id."""
    others = similar_documents(docs, size=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and leave out documents of which nothing remains."""
    left = without_repeats(docs, carry=True).where("n_removed < n_words or n_words = 0")
    out = _as_given(left, docs)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a passage of a benchmark item."""
    return _as_given(benchmark_overlap(docs, table(spark, data_dir, "benchmark"), carry=True).where("n_hit = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in sequences of 2048 tokens that mirror the mixture of sources."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
