"""Benchmark overlap against a search for every window in every document."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tastemap.llm import decontaminate
from tastemap.llm.decontaminate import benchmark_overlap, contaminated_documents


def cut(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, size=10):
    """(doc_id, n_words, n_hit, items) for every document."""
    known, out = {}, []
    for i, text in items:
        w = cut(text)
        for k in range(len(w) - min(size, len(w)) + 1 if w else 0):
            known.setdefault(tuple(w[k:k + size]), set()).add(i)
    lengths = {len(k) for k in known}
    for i, text in docs:
        w, hit, found = cut(text), set(), set()
        for n in lengths:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in known:
                    hit.update(range(k, k + n))
                    found |= known[tuple(w[k:k + n])]
        out.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def test_matches_plain_search(spark, docs, monkeypatch):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "Cc", "dé", "e1"])
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 2, 3, 9, 10, 11, 14, 14, 14])))) for k in range(40)]
    items = [(k, t) for k, t in items if len(t.split()) > 4] + [(3, "b b b b b b"), (90, "zz"), (91, "zz yy"), (92, None),
                                                               (93, "--"), (None, "zz yy xx"), (90, "zz")]
    rows = [(k, rng.choice([" ", "-", "\n"]).join(word() for _ in range(rng.randint(0, 300)))) for k in range(60)]
    rows += [(70, None), (71, ""), (72, "ZZ, yy. xx"), (73, "zz"), (74, "yy zz"), (None, "zz"), (73, "zz")]
    rows += [(80 + k, f"x {t} y") for k, (_, t) in enumerate(items[:9])]
    given = docs(*rows, items=F.lit(1), hit_from=F.lit("x"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 100):
        monkeypatch.setattr(decontaminate, "PASS_BYTES", limit)
        found = benchmark_overlap(given, bench, carry=True).collect()
        key = lambda r: (str(r[0]), r[1:])
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=key) == sorted(plain(rows, items), key=key)
        assert all(sum(r.hit_to) - sum(r.hit_from) == r.n_hit and r.document.hit_from == "x" for r in found)


def test_empty_tables(spark, docs):
    bench = spark.createDataFrame([(1, "zz")], "item_id long, text string")
    assert benchmark_overlap(docs("zz").limit(0), bench).count() == 0
    assert benchmark_overlap(docs("zz"), bench.limit(0)).first().n_hit == 0


def test_whole_table(spark, sf01):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{sf01}/{name}.parquet").collect()]
    expected = {i: (n, h, len(x), hashlib.sha256(",".join(x).encode()).hexdigest(), h > 0)
                for i, n, h, x in plain(read("documents", "doc_id"), read("benchmark", "item_id"))}
    found = {r.doc_id: tuple(r)[1:] for r in contaminated_documents(spark, sf01).collect()}
    assert found == expected and any(x[-1] for x in found.values())
