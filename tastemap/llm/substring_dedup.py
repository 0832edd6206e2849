"""Removal of passages that an earlier document already has.

Passages are found level by level. The first level looks at runs of about half the wanted
length or less: of the runs inside each passage only the one with the smallest fingerprint is
compared, so equal passages compare the same run while a quarter of all runs travels. Passages
whose run occurs in one document alone are settled; the others go on to runs of twice that
length, until the runs are whole passages or no candidates survive. Fingerprints have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.blocks import blocked, count_blocks, real_id, table
from tastemap.llm.words import NOT_SPACE, Words, covered, windows

_KEYS = "bucket long, block long, keys binary, owners binary"


def level_lengths(min_words: int, first: int = 8) -> list[int]:
    """Run lengths of the levels: each at most twice the one before, the last ``min_words``."""
    lengths = [min_words]
    while lengths[0] > first:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class _Passages:
    """All passages of a block's documents, which are in ascending order of id."""

    def __init__(self, table: pa.Table, size: int):
        self.table = table.sort_by("doc_id")
        self.ids = self.table["doc_id"].to_numpy()
        self.words, self.size = Words(self.table["text"], NOT_SPACE, lower=False), size
        text = self.words.text_of()
        ends = text[size - 1:]
        self.at = np.flatnonzero(text[:len(ends)] == ends)
        self.owner = self.ids[text[self.at]]

    def keys(self, length: int) -> np.ndarray:
        """The smallest fingerprint of the runs of ``length`` words inside each passage."""
        runs = windows(self.words.code, length)
        if not len(self.at):
            return np.zeros(0, np.uint64)
        n = len(self.words.code) - self.size + 1
        least = runs[:n].copy()
        for k in range(1, self.size - length + 1):
            np.minimum(least, runs[k:k + n], out=least)
        return least[self.at]


def _distinct(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest and largest owner."""
    if not len(keys):
        return keys, owner, owner
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[begin], np.minimum.reduceat(owner, begin), np.maximum.reduceat(owner, begin)


def _dealt(block: int, keys: np.ndarray, owner: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket that gets keys of this block."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, keys, owner = bucket[order], keys[order], owner[order]
    begin = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    end = np.r_[begin[1:], len(bucket)]
    return pa.table({
        "bucket": pa.array(bucket[begin], pa.int64()), "block": pa.array([block] * len(begin), pa.int64()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(begin, end)], pa.binary()),
        "owners": pa.array([owner[a:b].tobytes() for a, b in zip(begin, end)], pa.binary())})


def _received(table: pa.Table, dtype: type = np.uint64, column: str = "keys") -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()) if table.num_rows else b"", dtype)


def _offers(size: int, length: int, before: int, buckets: int) -> tuple[Callable, Callable]:
    """What a block asks about on a level: on the first one, and given the last level's answers."""
    def offer(table: pa.Table, known: np.ndarray | None) -> pa.Table:
        passages, block = _Passages(table, size), table["block"][0].as_py()
        keys, owner = passages.keys(length), passages.owner
        if known is not None:
            alive = np.isin(passages.keys(before), known)
            keys, owner = keys[alive], owner[alive]
        keys, least, most = _distinct(keys, owner)
        if length < size:  # the block stands for its documents; below zero: two of them have the key
            least = np.where(least < most, -block - 1, block + 1)
        return _dealt(block, keys, least, buckets)

    def first(table: pa.Table) -> pa.Table:
        return offer(table, None)

    def later(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _dealt(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), 1)
        return offer(table, _received(answers))

    return first, later


def _repeated(last: bool):
    """For each block, its keys that another document has: on the last level, one with a smaller id."""
    def answer(table: pa.Table) -> pa.Table:
        keys, owner = _received(table), _received(table, np.int64, "owners")
        sizes = [len(x) // 8 for x in table["keys"].to_pylist()]
        distinct, least, most = _distinct(keys, np.abs(owner) if not last else owner)
        at = np.searchsorted(distinct, keys)
        hit = least[at] < owner if last else (least[at] < most[at]) | (owner < 0)
        ends = np.cumsum(sizes)
        found = [keys[b - n:b][hit[b - n:b]].tobytes() for b, n in zip(ends, sizes)]
        out = pa.table({"block": table["block"], "keys": pa.array(found, pa.binary())})
        return out.filter(np.array([len(x) > 0 for x in found], bool))
    return answer


def without_repeats(docs: DataFrame, min_words: int = 13, doc_id: str = "doc_id", text: str = "text",
                    carry: bool = False) -> DataFrame:
    """Cut from each text the passages of ``min_words`` words that a document with a smaller id has.

    Passages are judged on the texts as given, not on what is left of them. Returns one row per
    document: doc_id, text (what is left, with its line breaks), n_words, n_removed, and with
    ``carry`` the other columns as the struct ``document``. A null text has no words and stays
    null; documents without an id come after all others; rows with equal ids never take words
    from each other. A block of documents and a share of the keys are held in memory at a time.
    """
    blocks = count_blocks(docs, text)
    rows = blocked(docs, blocks, doc_id, text, carry)
    by_block, found, before = rows.groupBy("block"), None, 0
    for length in level_lengths(min_words):
        first, later = _offers(min_words, length, before, blocks)
        offers = (by_block.applyInArrow(first, _KEYS) if found is None
                  else by_block.cogroup(found.groupBy("block")).applyInArrow(later, _KEYS))
        found = offers.groupBy("bucket").applyInArrow(_repeated(length == min_words), "block long, keys binary")
        before = length

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        passages = _Passages(table, min_words)
        words, keys = passages.words, passages.keys(min_words)
        distinct, least, _ = _distinct(keys, passages.owner)
        hit = np.isin(keys, _received(answers))
        if len(keys):
            hit |= least[np.searchsorted(distinct, keys)] < passages.owner
        gone = covered(passages.at[hit], min_words, len(words.code))
        removed = np.add.reduceat(np.r_[gone, False].astype(np.int64), words.first[:-1]) * (words.counts() > 0)
        given, texts = passages.table["text"], []
        for k in range(passages.table.num_rows):
            a, b = words.first[k:k + 2]
            texts.append(_left(words, gone, a, b, words.bounds[k], words.bounds[k + 1]) if removed[k] else given[k].as_py())
        out = {"doc_id": passages.table["doc_id"], "text": pa.array(texts, pa.string()),
               "n_words": pa.array(words.counts(), pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        return pa.table(out | ({"document": passages.table["document"]} if carry else {}))

    schema = T.StructType().add("doc_id", "long").add("text", "string").add("n_words", "long").add("n_removed", "long")
    if carry:
        schema.add(rows.schema["document"])
    out = by_block.cogroup(found.groupBy("block")).applyInArrow(cut, schema)
    return out.withColumn("doc_id", real_id())


def _left(words: Words, gone: np.ndarray, a: int, b: int, begin: int, end: int) -> str:
    """The text from byte ``begin`` to ``end`` without the words a to b that are gone and the space after them."""
    edges = np.flatnonzero(np.diff(np.r_[False, gone[a:b], False])) + a
    starts = np.r_[words.start[a:b], end]
    stops = starts[edges - a]
    keep = np.r_[begin, stops, end].reshape(-1, 2)
    return b"".join([words.data[x:y].tobytes() for x, y in keep]).decode("utf-8")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of the remaining ones for every document of a data folder."""
    out = without_repeats(table(spark, data_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
