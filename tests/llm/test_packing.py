"""Packed sequences: every id once, no gaps, and the mixture kept from sequence to sequence."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from tastemap.llm.packing import Schedule, pack_documents, packed_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [1]


@pytest.mark.parametrize("weights", [[5, 3, 1, 0.001], [1, 1, 1, 1], [9, 1, 5, 5]])
def test_schedule_is_a_deficit_round_robin(weights):
    turns, chunk = [40, 13, 27, 2], 4
    schedule = Schedule([n * chunk + k for k, n in enumerate(turns)], weights, chunk)
    due = sorted(((2 * t + 1) / max(1, round(w * (1 << 20) / max(weights))), q, t) for q, (n, w) in enumerate(zip(turns, weights)) for t in range(n))
    order = [(q, t) for _, q, t in due]
    found = schedule.place(np.array([q for q, _ in order]), np.array([t for _, t in order]))
    assert found.tolist() == [k * chunk for k in range(len(order))]
    assert schedule.place(np.arange(4), np.array(turns)).tolist() == [82 * 4, 82 * 4, 82 * 4 + 1, 82 * 4 + 3]


def check(pieces, texts, length):
    """Every id of every document lies in one place, and only the last sequence is short."""
    sequences, rows = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        rows[p.doc_id].append(p)
    assert sorted(sequences) == list(range(len(sequences)))
    for k, parts in sequences.items():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        total = sum(n for _, n in parts)
        assert total == length or k == len(sequences) - 1 and total < length
    assert rows.keys() == texts.keys()
    return rows


@pytest.mark.parametrize("length", [100, 300, 2048])
def test_every_id_once(docs, length):
    rng = random.Random(length)
    texts = {k: " ".join(rng.choice(["one", "two", "three", "né"]) for _ in range(rng.choice([0, 3, 200, 900]))) for k in range(50)}
    texts |= {70: None, 71: ""}
    given = docs(*texts.items(), source=F.when(F.col("doc_id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("doc_id") % 3)),
                 before=F.lit("x"))
    rows = check(pack_documents(given.repartition(3), PATH, 1, length).collect(), texts, length)
    for i, parts in rows.items():
        parts.sort(key=lambda p: p.start)
        ids = b"".join(p.ids for p in parts)
        assert np.frombuffer(ids, "<u4").tolist() == ids_of(texts[i]) and all(p.doc_tokens == len(ids) // 4 for p in parts)
    assert pack_documents(given.limit(0), PATH, 1).count() == 0


def test_mixture_is_kept(docs):
    given = docs(*["word " * 4000] * 12, source=F.when(F.col("doc_id") < 9, "a").otherwise("b"))
    share = Counter()
    for p in pack_documents(given, PATH, 1, mixture={"a": 1, "b": 1}).collect():
        if p.sequence_id < 10:
            share[p.doc_id < 9] += p.length
    assert share[True] == share[False]


def test_whole_table(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = check(packed_sequences(spark, sf01).collect(), texts, 2048)
    for i in list(texts)[::25]:
        ids = np.array(ids_of(texts[i]), "<u4")
        assert sum(p.length for p in rows[i]) == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in rows[i])
