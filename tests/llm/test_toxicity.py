"""The chain's probabilities against a sum over all taggings, and accuracy on held-out documents."""

import itertools
import random

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from tastemap.llm import toxicity
from tastemap.llm.toxicity import _Chains, fit, toxic_spans, toxicity_scores


def test_probabilities_match_all_taggings(monkeypatch):
    monkeypatch.setattr(toxicity, "CHAIN", 6)
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 6, 1, 8])
    odds, step = rng.normal(size=18), rng.normal(size=(2, 2))
    found, steps = _Chains(counts).probabilities(odds, step)
    expected, expected_steps, at = [], np.zeros((2, 2)), 0
    for n in (3, 6, 1, 6, 2):
        total, one, moves = 0, np.zeros(n), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=n):
            pairs = list(zip(tags, tags[1:]))
            weight = np.exp(sum(odds[at + k] for k in range(n) if tags[k]) + sum(step[p] for p in pairs))
            total, one = total + weight, one + weight * np.array(tags)
            for p in pairs:
                moves[p] += weight
        expected += (one / total).tolist()
        expected_steps += moves / total
        at += n
    assert np.allclose(found, expected) and np.allclose(steps, expected_steps)


def made_up(n, seed):
    """Texts made up for the test: the toxic half has one of two invented insults, one of them inflected."""
    rng = random.Random(seed)
    texts, labels = [], []
    for k in range(n):
        words = ["".join(rng.choice(["ba", "ne", "ri", "to"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 200))]
        if k % 2:
            words[rng.randrange(len(words))] = rng.choice(["Gnarf,", "zwurb" + rng.choice(["e", "ische", "ü", "ling"])])
        texts.append(" ".join(words))
        labels.append(k % 2)
    return texts, labels


def test_finds_insults_and_their_places(docs):
    tagger = fit(pa.array(made_up(300, 1)[0]), made_up(300, 1)[1])
    texts, labels = made_up(200, 2)
    found = {r.doc_id: r for r in toxic_spans(docs(*texts), tagger).collect()}
    assert np.mean([(found[k].score >= 0.5) == bool(y) for k, y in enumerate(labels)]) > 0.95
    odd = docs((1, None), (2, ""), (None, "né gnarf"), (4, "né " * 30000 + "gnarf!"), score=F.lit("x"), document=F.lit(1))
    found = {r.doc_id: r for r in toxic_spans(odd, tagger, carry=True).collect()}
    assert found[1].score == found[2].score < 0.5 and found[1].span_from == []
    assert (found[None].span_from, found[None].span_to) == ([3], [8]) and found[None].score >= 0.5
    assert (found[4].span_from, found[4].document.score) == ([90000], "x")
    assert toxic_spans(odd.limit(0), tagger).count() == 0


def test_words_that_clean_texts_have_too(docs):
    """One word like an insult proves nothing where clean texts have some; several do."""
    def given(seed):
        texts, labels = made_up(600, seed)
        rng = random.Random(seed)
        endings = ["ung", "est", "ick", "ald", "orf", "umm"]
        texts = [t.replace("Gnarf,", "clean").replace("zwurb", "kind") for t in texts]
        for k, toxic in enumerate(labels):
            for _ in range(rng.randint(2, 5) if toxic else rng.random() < 0.15):
                texts[k] += " snerp" + rng.choice(endings)
        return texts, labels
    texts, labels = given(1)
    texts = [t.replace("kind", "tone") for t in texts]
    tagger = fit(pa.array(texts), labels)
    texts, labels = given(2)
    found = {r.doc_id: r.score >= 0.5 for r in toxic_spans(docs(*[t.replace("kind", "tone") for t in texts]), tagger).collect()}
    assert np.mean([found[k] == bool(y) for k, y in enumerate(labels)]) > 0.93


def test_learns_nothing_from_one_kind(docs):
    for labels in ([], [0, 0], [1, 1]):
        tagger = fit(pa.array(["a b", "c"][:len(labels)], pa.string()), np.array(labels))
        assert all(r.score < 0.5 for r in toxic_spans(docs("a b", None), tagger).collect())


def test_accuracy_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = toxicity_scores(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out").collect()
    right = {y: np.mean([r.predicted == y for r in rows if r.toxic == y]) for y in (0, 1)}
    assert right[0] > 0.98 and right[1] > 0.9, right
