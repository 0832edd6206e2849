"""Passage removal against a plain search over every window."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tastemap.llm import blocks
from tastemap.llm.substring_dedup import level_lengths, remove_repeated_passages, without_repeats


def plain(rows, size):
    """(n_words, n_removed, kept words) by document id, by looking up every window."""
    first, words = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    out = {}
    for i, w in words.items():
        gone = {p for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for p in range(k, k + size)}
        out[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def test_levels_double():
    assert level_lengths(13) == [7, 13]
    assert level_lengths(50) == [7, 13, 25, 50]
    assert level_lengths(3) == [3]


def test_matches_plain_search(docs, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    rng = random.Random(3)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = [(k * 3 % 101, rng.choice([" ", "\n", " \t "]).join(w for _ in range(rng.randint(0, 4)) for w in rng.choice(passages)))
            for k in range(100)] + [(200, None), (201, ""), (202, "é x " * 30), (203, "é x " * 31)]
    for size in (3, 13, 20):
        found = {r.doc_id: r for r in without_repeats(docs(*rows), size).collect()}
        assert len(found) == len(rows)
        for i, (n, gone, kept) in plain(rows, size).items():
            assert (found[i].n_words, found[i].n_removed) == (n, gone)
            assert " ".join(re.findall(r"[^\x20\x09-\x0D]+", found[i].text or "")) == kept


def test_odd_rows_and_carried_columns(docs):
    text = "\n".join("one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split())
    rows = [(None, text), (None, text + " more"), (5, text), (5, text), (9, "new " + text + "\nlast line"), (10, None)]
    given = docs(*rows, block=F.lit("x"), keys=F.lit(None).cast("int"), n_words=F.lit(1.5))
    found = sorted(((r.doc_id, r.n_removed, r.text, r.document.block) for r in without_repeats(given, carry=True).collect()),
                   key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2] or ""))
    assert found == [(5, 0, text, "x"), (5, 0, text, "x"), (9, 14, "new last line", "x"), (10, 0, None, "x"),
                     (None, 14, "", "x"), (None, 14, "more", "x")]
    assert without_repeats(given.limit(0)).count() == 0


def test_whole_table(spark, sf01):
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    expected = plain(given.items(), 13)
    found = remove_repeated_passages(spark, sf01).collect()
    assert len(found) == len(given)
    for r in found:
        n, gone, kept = expected[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(kept.encode()).hexdigest())
