"""Scores against a plain dot product over counted runs, and accuracy on held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tastemap.llm import quality
from tastemap.llm.quality import fit, fit_on_labels, quality_scores, scored
from tastemap.llm.words import NOT_SPACE, Words


def made_up(n, seed):
    """Texts made up for the test: the bad half repeats its words or shouts."""
    rng = random.Random(seed)
    texts = []
    for k in range(n):
        words = ["".join(rng.choice(["ba", "ne", "ri", "to"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        if k % 4 == 1:
            words = [w for w in words for _ in range(9)]
        elif k % 4 == 3:
            words = [w.upper() + "!!" for w in words]
        texts.append(" ".join(words))
    return texts, [k % 2 == 0 for k in range(n)]


def test_scores_are_sparse_dot_products(docs):
    scorer = fit(pa.array(made_up(200, 1)[0]), made_up(200, 1)[1])
    assert 0 < len(scorer.places) < 5000
    texts, good = made_up(100, 2)
    found = {r.doc_id: r.score for r in scored(docs(*texts), scorer).collect()}
    assert np.mean([(found[k] >= 0.5) == y for k, y in enumerate(good)]) > 0.97
    weights = dict(zip(scorer.places.tolist(), scorer.values.tolist()))
    for k, text in enumerate(texts):
        counts = Counter(quality._features(Words(pa.array([text]), NOT_SPACE, lower=True))[0].tolist())
        odds = scorer.intercept + sum(weights.get(place, 0) * c for place, c in counts.items()) / sum(counts.values())
        assert math.isclose(found[k], 1 / (1 + math.exp(-odds)), rel_tol=1e-9)


def test_odd_rows(docs):
    scorer = fit(pa.array(made_up(200, 1)[0]), made_up(200, 1)[1])
    odd = docs((1, None), (2, ""), (3, " \n"), (None, "ba ne"), (4, "ba ne"), (4, "ba ne"), (5, "RI!! " * 200_000), score=F.lit("x"), label=F.lit(1))
    found = [(r.doc_id, r.score) for r in scored(odd, scorer).collect()]
    score = dict(found)
    assert len(found) == 7 and score[1] == score[2] == score[3] and score[None] == score[4] and score[5] < 0.5
    assert scored(odd.limit(0), scorer).count() == 0


def test_learns_nothing_from_one_kind(spark, docs):
    labels = "doc_id long, quality int"
    for known, score in (([], 0.5), ([(k, 1) for k in range(9)], 0.99), ([(k, 0) for k in range(9)] + [(None, 1), (3, None)], 0.01)):
        scorer = fit_on_labels(docs(*"abcdefghi"), spark.createDataFrame(known, labels))
        assert all(abs(r.score - score) < 0.01 for r in scored(docs("a b", None), scorer).collect())


def test_accuracy_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = quality_scores(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out").collect()
    right = {y: np.mean([r.predicted == y for r in rows if r.quality == y]) for y in (0, 1)}
    assert right[0] > 0.97 and right[1] > 0.98, right
