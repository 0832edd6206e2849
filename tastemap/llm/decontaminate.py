"""Find documents that contain passages of benchmark items.

An item's window is found through its rarest shingle. For every slice of documents the shingles
of all windows are counted there; a window with a shingle that does not occur is ruled out, and
the others are looked for only where their rarest shingle occurs, if the document is long enough
on both sides of it. What is left is compared over the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.blocks import table
from tastemap.llm.words import ALPHANUMERIC, Words, slices, windows

#: Text of the items that one pass over the documents looks for; more items take more passes.
PASS_BYTES = 16 << 20

_SHINGLE = 3


class _Windows:
    """Windows of one length: fingerprints in ascending order, the items of each, and its shingles."""

    def __init__(self, length: int, found: list[tuple[int, int, np.ndarray]]):
        self.length, self.shingle = length, min(length, _SHINGLE)
        by_code: dict[int, tuple[np.ndarray, set[int]]] = {}
        for code, item, shingles in found:
            by_code.setdefault(code, (shingles, set()))[1].add(item)
        self.code = np.array(sorted(by_code), np.uint64)
        self.items = [sorted(by_code[int(c)][1]) for c in self.code]
        shingles = np.stack([by_code[int(c)][0] for c in self.code])
        self.known, place = np.unique(shingles, return_inverse=True)
        self.place = place.reshape(shingles.shape)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.known & np.uint64(0xFFFF)] = True

    def search(self, words: Words, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of the windows that occur, and which window each is."""
        size = len(words.code) - self.length + 1
        runs = windows(words.code, self.shingle)
        at = np.flatnonzero(self.maybe[runs & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.known, runs[at]), len(self.known) - 1)
        real = self.known[place] == runs[at]
        at, place = at[real], place[real]
        times = np.bincount(place, minlength=len(self.known))
        counts = times[self.place]
        rarest = counts.argmin(1)
        possible = np.flatnonzero(counts.min(1) > 0)
        order = np.argsort(place, kind="stable")
        begin = np.searchsorted(place[order], np.arange(len(self.known)))
        key = self.place[possible, rarest[possible]]
        n = times[key]
        which = np.repeat(possible, n)
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = at[order][np.repeat(begin[key], n) + step] - rarest[which]
        fits = (start >= 0) & (start < size)
        start, which = start[fits], which[fits]
        fits = text[start] == text[start + self.length - 1]
        start, which = start[fits], which[fits]
        same = _runs(words.code, start, self.length) == self.code[which]
        return start[same], which[same]


def _runs(code: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the runs of ``length`` words from each of ``start``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    distinct, back = np.unique(start, return_inverse=True)
    picked = code[distinct[:, None] + np.arange(length)].ravel()
    return windows(picked, length)[::length][back]


def _index(items: pa.Table, size: int) -> tuple[list[_Windows], list[str | None]]:
    """The windows of all items by length, and the items' ids."""
    words, found = Words(items["text"], ALPHANUMERIC, lower=True), {}
    for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        length = min(size, b - a)
        if length:
            code = words.code[a:b]
            shingles = windows(code, min(length, _SHINGLE))
            for p, run in enumerate(windows(code, length).tolist()):
                found.setdefault(length, []).append((run, k, shingles[p:p + length - min(length, _SHINGLE) + 1]))
    return [_Windows(n, rows) for n, rows in sorted(found.items())], items["item_id"].to_pylist()


def benchmark_overlap(docs: DataFrame, items: DataFrame, size: int = 10, doc_id: str = "doc_id", text: str = "text",
                      carry: bool = False) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII, lower-cased (A-Z). A window is
    ``size`` consecutive words of an item, or all of a shorter item. Returns one row per document:
    doc_id, n_words, n_hit, items (ids of the items found, as strings in ascending order), hit_from
    and hit_to (the marked runs of words, ends excluded), and with ``carry`` the whole row as the
    struct ``document``. A null text has no words. An item without an id marks words but is not
    listed; items that share an id are listed once; items without words are never found.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("document")] if carry else []
    none = F.array().cast("array<long>")
    out = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
                      F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"),
                      none.alias("hit_from"), none.alias("hit_to"), *row)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        index = spark.sparkContext.broadcast(_index(part, size))
        out = out.mapInArrow(_marker(index), T.StructType([T.StructField(f.name, f.dataType) for f in out.schema]))
    return out if carry else out.drop("text")


def _marker(index) -> callable:
    """Adds what the windows of ``index`` mark to the rows of a record batch."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length, ids = index.value
        for batch in slices(batches, "text"):
            words = Words(batch["text"], ALPHANUMERIC, lower=True)
            text, edges = words.text_of(), np.zeros(len(words.code) + 1, np.int64)
            found = [set(x) for x in batch["items"].to_pylist()]
            for k, (a, b) in enumerate(zip(batch["hit_from"].to_pylist(), batch["hit_to"].to_pylist())):
                np.add.at(edges, np.array(a, int) + words.first[k], 1)
                np.subtract.at(edges, np.array(b, int) + words.first[k], 1)
            for group in by_length:
                start, which = group.search(words, text) if len(words.code) >= group.length else ((), ())
                if len(start):
                    np.add.at(edges, start, 1)
                    np.subtract.at(edges, start + group.length, 1)
                    for t, w in set(zip(text[start].tolist(), which.tolist())):
                        found[t].update(ids[k] for k in group.items[w] if ids[k] is not None)
            hit = np.cumsum(edges[:-1]) > 0
            begins = hit & np.r_[True, ~hit[:-1] | (text[1:] != text[:-1])][:len(hit)]
            ends = hit & np.r_[~hit[1:] | (text[1:] != text[:-1]), True][:len(hit)]
            begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
            per_text = np.bincount(text[begins], minlength=batch.num_rows)
            offsets = pa.array(np.r_[0, np.cumsum(per_text)], pa.int32())
            new = {"n_words": pa.array(words.counts(), pa.int64()),
                   "n_hit": pa.array(np.bincount(text[hit], minlength=batch.num_rows), pa.int64()),
                   "items": pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                   "hit_from": pa.ListArray.from_arrays(offsets, pa.array(begins - words.first[text[begins]], pa.int64())),
                   "hit_to": pa.ListArray.from_arrays(offsets, pa.array(ends + 1 - words.first[text[ends]], pa.int64()))}
            yield pa.record_batch({name: new.get(name, batch[name]) for name in batch.schema.names})
    return mark


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every document of a data folder overlaps with its benchmark items."""
    found = benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
