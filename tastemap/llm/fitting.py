"""Fit a model on a bounded sample inside one task, so that only the model reaches the driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The most bytes that a text of a sample may have.
SAMPLE_BYTES = 1 << 16


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Texts of at most ``size`` documents of each label 0 and 1: text and label.

    They are the labelled documents whose ids have the smallest hashes; of these, texts of more
    than ``SAMPLE_BYTES`` are left out. Rows without an id or a label don't count; of a document
    labelled twice, the higher label does.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    some = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for k in (0, 1)]
    chosen = F.broadcast(some[0].union(some[1]))  # at most 2 * size rows
    return docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES).join(chosen, "doc_id")


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Any]) -> Any:
    """What ``fit`` makes of the rows of ``sample``, in a fixed order. It runs in one task, so the sample must be bounded."""
    order = [(name, "ascending") for name in sample.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            model = fit(pa.Table.from_batches(rows).sort_by(order))
            yield pa.record_batch({"model": pa.array([pickle.dumps(model)], pa.binary())})

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else fit(sample.limit(0).toArrow())
