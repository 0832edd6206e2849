"""Exact join of documents whose sets of word shingles are similar, by groups of documents.

1. The shingles of a document are put in one order for all documents: those that many documents
   share come last. Two similar documents must share one of their first shingles (the *prefix*),
   early enough that what follows can still make up the overlap.
   Of documents with equal sets only the one with the smallest id is compared with others.
2. Documents are put into groups around the most central document of each shared prefix shingle,
   after comparing the whole sets.
3. A matrix keeps, for every group, the union of its members' prefix shingles with the largest
   remainder behind each. A document opens only those other groups whose bound reaches the
   overlap it needs, and is compared with the members that the bound lets through.

No pair is lost: documents of one group are linked already, and each pair across groups that
could be similar is opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.blocks import NO_ID, real_id, table, written
from tastemap.llm.components import components
from tastemap.llm.words import NOT_SPACE, Words, mix, slices, windows

#: Counters for how many documents have a shingle; shingles that share a counter count together.
#: They only shape the order, so their number never changes a result.
COUNTERS = 1 << 21

_PIECES = 256
_RARE = 1 << 16


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text in ascending order; all words of a shorter text are one."""
    words = Words(texts, NOT_SPACE, lower=True)
    runs, out = windows(words.code, size) >> np.uint64(2), []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        found = runs[a:b - size + 1] if b - a >= size else windows(words.code[a:b], b - a)[:1] >> np.uint64(2) if b > a else runs[:0]
        out.append(np.unique(found))
    return out


def _ordered(shingles: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The set in the common order: by the level of each shingle's counter, rarest first."""
    place = level[shingles & np.uint64(len(level) - 1)].astype(np.uint64) << np.uint64(53)
    return np.sort(place | shingles >> np.uint64(9))


def _levels(docs: DataFrame, size: int) -> np.ndarray:
    """For each counter, on a logarithmic scale, how many documents have its shingles."""
    counters = COUNTERS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters, "<i8")
        for batch in slices(batches, "text"):
            found = np.concatenate(shingle_sets(batch["text"], size)) & np.uint64(counters - 1)
            total += np.bincount(found.astype(np.int64), minlength=counters)
        yield pa.record_batch({"piece": pa.array(range(_PIECES), pa.int64()),
                               "task": pa.array([TaskContext.get().partitionId()] * _PIECES, pa.int64()),
                               "counts": pa.array([x.tobytes() for x in np.split(total, _PIECES)], pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x.as_py(), "<i8") for x in rows["counts"])
        return pa.table({"piece": rows["piece"][:1], "counts": pa.array([counts.tobytes()], pa.binary())})

    rows = docs.select("text").mapInArrow(count, "piece long, task long, counts binary")
    some = rows.groupBy("piece", F.floor(F.col("task") / 1000)).applyInArrow(add, "piece long, counts binary")
    found = some.groupBy("piece").applyInArrow(add, "piece long, counts binary").toArrow().sort_by("piece")
    total = np.frombuffer(b"".join(found["counts"].to_pylist()), "<i8") if found.num_rows else np.zeros(COUNTERS)
    return np.round(8 * np.log2(total + 1)).astype(np.uint16)


def _overlap(n: str, m: str, percent: int) -> str:
    """SQL: (100 + percent) times the overlap that sets of ``n`` and ``m`` shingles need at least."""
    return f"{percent} * ({n} + {m})"


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Put documents that are linked, directly or through others, into one class.

    Two documents are linked when 100 * intersection >= percent * union of their sets of
    ``size``-word shingles, words being lower-cased (A-Z). Returns one row per document: doc_id,
    n_shingles, component_id (the smallest id of its class). Texts that are null or have no words
    have no shingles and are linked with nothing. Rows with equal ids count as one document;
    rows without an id are given a null component_id of their own and link nothing.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    level = docs.sparkSession.sparkContext.broadcast(_levels(docs, size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [_ordered(s, level.value) for s in shingle_sets(batch["text"], size)]
            first = [s[:len(s) - -(-percent * len(s) // 100) + 1].astype(np.int64) for s in sets]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n": pa.array([len(s) for s in sets], pa.int64()),
                                   "code": pa.array([int(mix(s).sum().astype(np.int64)) for s in sets], pa.int64()),
                                   "rare": pa.array([_RARE - int(64 * (s >> 53).mean()) if len(s) else 0 for s in first], pa.int64()),
                                   "prefix": pa.array(first, pa.list_(pa.int64()))})

    sets = written(docs.mapInArrow(prefixes, "doc_id long, n long, code long, rare long, prefix array<long>"), "prefixes")
    filled = sets.where((F.col("doc_id") != NO_ID) & (F.col("n") > 0))
    first = filled.groupBy("n", "code").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a <> last")
    copies = written(filled.select("n", "code", F.col("doc_id").alias("b")).join(first, ["n", "code"]).where("a <> b")
                     .select("a", "b").distinct(), "copies")
    entries = filled.select("doc_id", "n", "code", "rare", F.posexplode("prefix").alias("at", "shingle"))
    # the more frequent the shingles of its prefix, the more central a document is among similar ones
    entries = entries.withColumn("rank", F.shiftleft("rare", 40) + F.pmod("code", F.lit(1 << 40)))
    entries = entries.withColumn("rest", F.col("n") - F.col("at")).drop("at", "code", "rare")
    shared = written(entries.groupBy("shingle").agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
                     .where("least <> most").drop("most"), "shared")
    entries = written(entries.join(shared, "shingle").join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti"), "entries")

    prefixes = filled.select("doc_id", "n", "prefix")
    enough = f"{100 + percent} * least(x.rest, y.rest) >= {_overlap('x.n', 'y.n', percent)}"
    central = entries.where("rank = least")
    around = entries.alias("x").join(central.alias("y"), F.expr(f"x.shingle = y.shingle and x.doc_id <> y.doc_id and {enough}"))
    links = _linked(docs, _possible(_pairs(around), prefixes, percent), size, percent)

    groups = components(links)
    member = entries.drop("least", "rank").join(groups, "doc_id", "left").withColumn(
        "group", F.coalesce("component_id", "doc_id")).drop("component_id")
    several = member.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    member = written(member.join(several.select("shingle"), "shingle"), "members")
    matrix = member.groupBy("shingle", "group").agg(F.max("rest").alias("rest"), F.min("n").alias("n"))
    opened = member.alias("x").join(matrix.alias("y"), F.expr(f"x.shingle = y.shingle and x.group > y.group and {enough}"))
    opened = opened.select("x.*", F.col("y.group").alias("other"))
    across = opened.alias("x").join(member.alias("y"), F.expr(f"x.shingle = y.shingle and x.other = y.group and {enough}"))
    more = _linked(docs, _possible(_pairs(across), prefixes, percent), size, percent)

    classes = components(links.union(more).union(copies))
    return sets.select("doc_id", F.col("n").alias("n_shingles")).join(classes, "doc_id", "left").select(
        real_id(), "n_shingles", F.coalesce("component_id", real_id()).alias("component_id"))


def _pairs(joined: DataFrame) -> DataFrame:
    """Distinct pairs of ids, the smaller one first."""
    return joined.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs whose prefixes show that their whole sets can't overlap enough.

    Up to the place in the common order where the first of the two prefixes ends, what both have is
    known; behind it, at most all of the shorter remainder is shared.
    """
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m, keep = batch["n"].to_pylist(), batch["m"].to_pylist(), []
            for k, (x, y) in enumerate(zip(batch["x"], batch["y"])):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                end = min(x[-1], y[-1])
                x, y = x[x <= end], y[y <= end]
                most = len(np.intersect1d(x, y, assume_unique=True)) + min(n[k] - len(x), m[k] - len(y))
                keep.append((100 + percent) * most >= percent * (n[k] + m[k]))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(sets.toDF("a", "n", "x"), "a").join(sets.toDF("b", "m", "y"), "b")
    return both.select("a", "b", "n", "m", "x", "y").mapInArrow(bound, "a long, b long").distinct()


def _linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs whose whole sets are similar enough."""
    pairs = written(pairs, "pairs")
    named = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "shingles": pa.array([s.tobytes() for s in shingle_sets(batch["text"], size)], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = written(docs.join(named, "doc_id").mapInArrow(whole, "doc_id long, shingles binary"), "sets")
    both = (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y"))
    return written(both.mapInArrow(compare, "a long, b long").distinct(), "similar")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle counts and near-duplicate classes of every document of a data folder."""
    return similar_documents(table(spark, data_dir, "documents"))
