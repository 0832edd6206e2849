"""A table of token ids in which every id can be read without decoding its neighbours.

Ids are kept as directly addressable codes. The lowest eight bits of every id make up the first
level, the next eight bits of those ids that have more the second, and so on. A bitmap per level
tells which ids go on, and a directory of counts gives an id's place on the next level. Each row
of the table is a segment of whole documents in ascending order of id:

    part, first      the part of the order it belongs to, and the ids of the part before it
    doc_ids, ends    its documents and where each ends, counted from the segment's start
    levels           per level, one byte for every id that reaches it
    more, ranks      per level, the bitmap and the number of bits set before every 512th
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.blocks import NO_ID, real_id, table, written
from tastemap.llm.tokens import description, encoder
from tastemap.llm.words import slices

#: Ids after which a segment ends with the document it is in.
SEGMENT_IDS = 1 << 20

_STEP = 512
_SCHEMA = ("part long, first long, doc_ids binary, ends binary, levels array<binary>, more array<binary>, ranks array<binary>")


class Codes:
    """Directly addressable codes of a sequence of unsigned integers."""

    def __init__(self, levels: list[bytes], more: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.more = [np.frombuffer(x, np.uint8) for x in more]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """The levels, bitmaps and directories of ``ids``."""
        levels, more, ranks = [], [], []
        while len(ids):
            rest = ids >> 8
            on = rest > 0
            bits = np.packbits(on, bitorder="little")
            before = np.cumsum(np.add.reduceat(on, np.arange(0, len(on), _STEP), dtype="<u4"), dtype="<u4")
            levels.append((ids & 255).astype(np.uint8).tobytes())
            more.append(bits.tobytes())
            ranks.append(np.r_[np.zeros(1, "<u4"), before].astype("<u4").tobytes())
            ids = rest[on]
        return levels, more, ranks

    def __len__(self) -> int:
        return len(self.levels[0]) if self.levels else 0

    def __getitem__(self, k: int) -> int:
        """The id at position ``k``, from one byte of each level that it reaches."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        value = 0
        for depth, (level, more, ranks) in enumerate(zip(self.levels, self.more, self.ranks)):
            value |= int(level[k]) << 8 * depth
            if not more[k >> 3] >> (k & 7) & 1:
                break
            block = k // _STEP
            bits = np.unpackbits(more[block * _STEP // 8:(k >> 3) + 1], bitorder="little")
            k = int(ranks[block]) + int(bits[:k - block * _STEP].sum())
        return value

    def all(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(0, "<u4")
        for level, more in zip(reversed(self.levels), reversed(self.more)):
            here = level.astype("<u4")
            here[np.unpackbits(more, count=len(level), bitorder="little").astype(bool)] |= out << 8
            out = here
        return out


def store_tokens(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, and write them as a table of segments.

    ``tokenizer`` is the path of a tokenizer's JSON file. Documents are written in ascending order
    of id, those without one last and those of equal id by their text; a null text is empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(description(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, ids, pieces, size = TaskContext.get().partitionId(), 0, [], [], 0
        encode = encoder(model.value).encode

        def segment() -> pa.RecordBatch:
            codes = Codes.pack(np.frombuffer(b"".join(pieces), "<u4"))
            ends = np.cumsum([len(x) // 4 for x in pieces], dtype="<i8")
            row = [part, first, np.array(ids, "<i8").tobytes(), ends.tobytes(), *codes]
            return pa.record_batch([pa.array([x], t) for x, t in zip(row, [pa.int64()] * 2 + [pa.binary()] * 2 + [pa.list_(pa.binary())] * 3)],
                                   ["part", "first", "doc_ids", "ends", "levels", "more", "ranks"])

        for batch in slices(batches, "text"):
            for k, t in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(k)
                pieces.append(encode(t.as_py()) + end)
                size += len(pieces[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    first, ids, pieces, size = first + size, [], [], 0
        if ids:
            yield segment()

    ordered = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(segments, _SCHEMA), "tokens")


def stored_documents(store: DataFrame) -> DataFrame:
    """The documents of a table of segments: doc_id, start (ids of all documents before it) and ids.

    ``ids`` are little-endian unsigned 32-bit integers. One number per part passes through the
    driver, to tell where each part begins.
    """
    sizes = store.groupBy("part").agg(F.sum(F.octet_length(F.element_at("levels", 1))).alias("n")).orderBy("part").toPandas()
    begins = dict(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Codes(row["levels"], row["more"], row["ranks"]).all()
                ends = np.frombuffer(row["ends"], "<i8")
                starts = np.r_[0, ends[:-1]]
                yield pa.record_batch({
                    "doc_id": pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                    "start": pa.array(starts + begins[row["part"]] + row["first"]),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    return store.mapInArrow(documents, "doc_id long, start long, ids binary").withColumn("doc_id", real_id())


def stored_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a data folder's documents as token ids and describe what the files hold for each."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = stored_documents(store_tokens(table(spark, data_dir, "documents"), path, end_id=2))
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
