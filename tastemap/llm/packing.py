"""Pack documents into training sequences that keep to a mixture of sources.

Every source is a queue of tokens, served in turns of a fixed number of tokens (a *chunk*). A
source's turns are spread evenly over the whole run in proportion to its weight, which is the
order of a deficit round-robin: what a source is short of in one sequence is made up in the next
ones. The number of turns served before any given one follows from the weights alone, so every
task places its own documents, and deficits carry over from task to task without a common queue.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm.blocks import table, written
from tastemap.llm.tokens import description, encoder
from tastemap.llm.words import slices

#: Tokens that a source gets in one turn.
CHUNK = 256


class Schedule:
    """Places the tokens of several queues in one order.

    ``sizes`` are the queues' tokens and ``weights`` their shares of the mixture. A queue that
    runs out early leaves its share to the others. What remains of each queue after its last
    full chunk comes at the end, queue after queue.
    """

    def __init__(self, sizes: list[int], weights: list[float], chunk: int = CHUNK):
        self.chunk, self.turns = chunk, np.array(sizes, np.int64) // chunk
        scale = (1 << 20) / max([*weights, 1e-9])
        self.weights = np.maximum(1, np.round(np.array(weights, float) * scale)).astype(np.int64)
        rest = np.array(sizes, np.int64) % chunk
        self.tails = self.turns.sum() * chunk + np.cumsum(rest) - rest

    def place(self, queue: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Position of the first token of the given turns (counted from 0) of the given queues."""
        before, own = np.zeros(len(turn), np.int64), self.weights[queue]
        for other, (weight, turns) in enumerate(zip(self.weights, self.turns)):
            due = (2 * turn + 1) * weight - (other >= queue)  # equal times: in order of the queues
            before += np.where(queue == other, turn, np.minimum((due // own + 1) // 2, turns))
        return np.where(turn < self.turns[queue], before * self.chunk, self.tails[queue])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
                   mixture: Mapping[str, float] | None = None, doc_id: str = "doc_id", text: str = "text",
                   source: str = "source") -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, and lay them out in sequences of ``length`` tokens.

    ``mixture`` gives the weight of each source; one that it leaves out weighs as much as it has
    tokens, relative to all tokens. Without it every sequence mirrors the whole table. Only the
    last sequence can be short. Returns one row per piece of a document: doc_id, start (ids of the
    document before the piece), length, ids (little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset. A null text is empty, and documents without a source are a source of
    their own. The driver holds one number for each source and task.
    """
    model = docs.sparkSession.sparkContext.broadcast(description(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, encode = TaskContext.get().partitionId(), {}, encoder(model.value).encode
        for batch in slices(batches, "text"):
            rows, ids = [], []
            for name, t in zip(batch["source"].to_pylist(), batch["text"]):
                ids.append(encode(t.as_py()) + end)
                rows.append(before.get(name, 0))
                before[name] = rows[-1] + len(ids[-1]) // 4
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            small = [np.frombuffer(x, "<u4") for x in ids]
            small = [x.astype("<u2") if x.max() < 1 << 16 else x for x in small]
            yield pa.record_batch({"part": pa.array([part] * len(rows), pa.int64()), "source": batch["source"],
                                   "doc_id": batch["doc_id"], "before": pa.array(rows, pa.int64()), "n": sizes,
                                   "ids": pa.array([x.tobytes() for x in small], pa.binary())})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"))
    rows = written(rows.mapInArrow(encoded, "part long, source string, doc_id long, before long, n long, ids binary"), "encoded")

    sizes = rows.groupBy("source", "part").agg(F.sum("n").alias("n")).orderBy("source", "part").toPandas()
    names = list(dict.fromkeys(None if x is None or x != x else x for x in sizes["source"]))
    totals = sizes.groupby("source", dropna=False, sort=False)["n"]
    begins = {(None if s != s else s, p): b for s, p, b in zip(sizes["source"], sizes["part"], totals.cumsum() - sizes["n"])}
    total = [int(x) for x in totals.sum()]
    share = {name: n / max(1, sum(total)) for name, n in zip(names, total)}
    schedule = Schedule(total, [(mixture or {}).get(name, share[name]) for name in names])
    plan = docs.sparkSession.sparkContext.broadcast((schedule, {n: k for k, n in enumerate(names)}, begins))

    def laid_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule, number, begins = plan.value
        for batch in slices(batches, "ids"):
            if batch.num_rows:
                yield _pieces(batch, schedule, number, begins, length)

    return rows.mapInArrow(laid_out, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _pieces(batch: pa.RecordBatch, schedule: Schedule, number: dict, begins: dict, length: int) -> pa.RecordBatch:
    """Cut a batch of encoded documents where their chunks and the sequences end."""
    chunk, n = schedule.chunk, batch["n"].to_numpy()
    sources, parts = batch["source"].to_pylist(), batch["part"].to_pylist()
    queue = np.array([number[s] for s in sources])
    first = batch["before"].to_numpy() + np.array([begins[key] for key in zip(sources, parts)])
    turns = (first + n - 1) // chunk - first // chunk + 1
    doc = np.repeat(np.arange(len(n)), turns)
    turn = first[doc] // chunk + np.arange(len(doc)) - np.repeat(np.cumsum(turns) - turns, turns)
    start = np.maximum(turn * chunk, first[doc])
    size = np.minimum((turn + 1) * chunk, first[doc] + n[doc]) - start
    place = schedule.place(queue[doc], turn) + start - turn * chunk
    start -= first[doc]
    # a chunk may lie across the end of a sequence; then its second part begins the next one
    over = np.maximum(0, place % length + size - length)
    while over.any():
        again = np.flatnonzero(over)
        size = np.r_[size - over, over[again]]
        doc, start, place = (np.r_[doc, doc[again]], np.r_[start, start[again] + size[again]], np.r_[place, place[again] + size[again]])
        over = np.maximum(0, place % length + size - length)
    order = np.lexsort((start, doc))
    doc, start, size, place = doc[order], start[order], size[order], place[order]
    joined = np.r_[False, (doc[1:] == doc[:-1]) & (place[1:] == place[:-1] + size[:-1]) & (place[1:] % length > 0)]
    begin = np.flatnonzero(~joined)
    doc, start, size, place = doc[begin], start[begin], np.add.reduceat(size, begin), place[begin]
    ids = [np.frombuffer(x, "<u2" if len(x) == 2 * k else "<u4").astype("<u4") for x, k in zip(batch["ids"].to_pylist(), n.tolist())]
    return pa.record_batch({
        "doc_id": batch["doc_id"].take(pa.array(doc)), "start": pa.array(start), "length": pa.array(size),
        "ids": pa.array([ids[d][a:a + k].tobytes() for d, a, k in zip(doc.tolist(), start.tolist(), size.tolist())], pa.binary()),
        "doc_tokens": pa.array(n[doc]), "sequence_id": pa.array(place // length), "offset": pa.array(place % length)})


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of a data folder's documents in training sequences."""
    return packed(table(spark, data_dir, "documents"))
