"""Similarity classes against a comparison of every pair."""

import random
import re

import pytest

from tastemap.llm import jaccard_join
from tastemap.llm.jaccard_join import near_duplicate_classes, similar_documents


def plain(rows, size=4, percent=85):
    """(number of shingles, class) by document id, by comparing every pair that shares a shingle."""
    sets, having = {}, {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        for s in sets[i]:
            having.setdefault(s, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sets:
        for j in {j for s in sets[i] for j in having[s] if j < i}:
            both = len(sets[i] & sets[j])
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


def got(df):
    rows = df.collect()
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("counters", [256, 1 << 21])
def test_matches_all_pairs(docs, monkeypatch, counters):
    monkeypatch.setattr(jaccard_join, "COUNTERS", counters)
    rng = random.Random(counters)
    bases = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(3, 60))] for _ in range(15)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "one two")]
    for i in range(6, 240):
        w = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            w[rng.randrange(len(w))] = rng.choice("abcdef")
        rows.append((i, " ".join(w)))
    rng.shuffle(rows)
    assert got(similar_documents(docs(*rows))) == plain(rows)


def test_chain_is_one_class(docs):
    words = [f"w{k}" for k in range(400)]
    rows = [(30 - k, " ".join(words[k * 8:k * 8 + 120])) for k in range(30)]
    assert got(similar_documents(docs(*rows))) == plain(rows)


def test_odd_rows(docs):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (9, "A B  C\nd e")]
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_documents(docs(*rows)).collect())
    assert found == [("7", 2, "7"), ("7", 2, "7"), ("9", 2, "7"), ("None", 2, "None"), ("None", 2, "None")]
    assert similar_documents(docs(*rows).limit(0)).count() == 0


def test_whole_table(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    assert got(near_duplicate_classes(spark, sf01)) == plain(rows)
