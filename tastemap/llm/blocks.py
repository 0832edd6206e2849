"""Blocks of documents, and steps that write what they made before the next one reads it.

A block is a set of documents of about eight megabytes of text, chosen by a hash of their ids,
so it holds the same documents in every pass and after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.session import materialize

#: Text of one block; a task's arrays take some twenty times as much.
BLOCK_BYTES = 8 << 20

#: Stands for a missing document id: such documents come after all others.
NO_ID = (1 << 63) - 1

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def count_blocks(docs: DataFrame, text: str = "text") -> int:
    """How many blocks the texts fill."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return size // BLOCK_BYTES + 1


def blocked(docs: DataFrame, blocks: int, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """Columns block, doc_id and text; with ``carry`` also ``document``, a struct of the whole row but its text."""
    number = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("document")] if carry else []
    return docs.select(F.pmod(F.xxhash64(number), F.lit(blocks)).alias("block"), number.alias("doc_id"),
                       F.col(text).alias("text"), *row)


def real_id(column: str = "doc_id") -> F.Column:
    """The document id as given: null where it was missing."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias("doc_id")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder; its shuffle files are removed once it is written."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(_CLEANUP, before)
