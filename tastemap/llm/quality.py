"""Score the quality of documents by a logistic regression over hashed word n-grams.

A word is seen in two ways: as itself in lower case, and as its shape (letter case, digits, closing
mark, and whether it repeats a word just before). Runs of one and two words and of one to three
shapes are hashed to places of one weight vector. The weights follow the regularised leader
(FTRL-Proximal), which leaves most of them at zero, and a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.blocks import table
from tastemap.llm.fitting import fit_in_task, labelled_sample
from tastemap.llm.words import NOT_SPACE, Words, mix, slices, windows

#: Documents of each label that a model is fitted on.
SAMPLE = 1000

#: Documents that score at least this much are kept.
KEEP = 0.7

_PLACES = 1 << 20
_WORD_RUNS, _SHAPE_RUNS = (1, 2), (1, 2, 3)

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A) | (_BYTES >= 0x80)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)


def _shapes(words: Words) -> np.ndarray:
    """A code for each word's shape; words of the same shape share it."""
    shape = np.zeros(len(words.start), np.uint64)
    if not len(shape):
        return shape
    for kind in (_UPPER, _LOWER, _DIGIT):
        seen = np.r_[0, np.cumsum(kind[words.data], dtype=np.int64)]
        among = seen[words.end] - seen[words.start]
        shape = shape * np.uint64(3) + np.minimum(among, 2).astype(np.uint64)  # none, one or more of the kind
    text = words.text_of()
    for back in (1, 2):
        again = np.zeros(len(shape), bool)
        again[back:] = (words.code[back:] == words.code[:-back]) & (text[back:] == text[:-back])
        shape = shape * np.uint64(2) + again.astype(np.uint64)
    last = words.data[words.end - 1]
    mark = np.where((_UPPER | _LOWER | _DIGIT)[last], 0, last)
    return mix(shape * np.uint64(256) + mark.astype(np.uint64))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The place of every run's weight, and the text that the run lies in."""
    text, places, owners = words.text_of(), [], []
    for view, (codes, runs) in enumerate(((words.code, _WORD_RUNS), (_shapes(words), _SHAPE_RUNS))):
        for n in runs:
            hashed = mix(windows(codes, n) + np.uint64(8 * view + n))
            inside = text[:len(hashed)] == text[n - 1:]
            places.append((hashed[inside] % np.uint64(_PLACES)).astype(np.int32))
            owners.append(text[:len(hashed)][inside])
    return np.concatenate(places), np.concatenate(owners)


@dataclass
class Scorer:
    """A fitted regression: the places of its weights that aren't zero, these weights, and the intercept."""

    places: np.ndarray
    values: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        """All weights by place."""
        weights = np.zeros(_PLACES)
        weights[self.places] = self.values
        return weights


def _score(words: Words, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Each text's score from 0 to 1; a run counts by its share of the text's runs."""
    places, owner = _features(words)
    size = len(words.first) - 1
    total = np.bincount(owner, weights[places], size)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(np.bincount(owner, minlength=size), 1) + intercept, -30, 30)))


def fit(texts: pa.Array, good: np.ndarray, rounds: int = 5, rate: float = 20.0, l1: float = 0.002, l2: float = 1e-4) -> Scorer:
    """Fit a scorer on texts and their labels, one text at a time. Without texts of both kinds all texts score alike."""
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return Scorer(np.zeros(0, np.int32), np.zeros(0), 0.0 if not len(good) else 5.0 if good.all() else -5.0)
    places, owner = _features(Words(texts, NOT_SPACE, lower=True))
    order = np.argsort(owner, kind="stable")
    first = np.searchsorted(owner[order], np.arange(len(good) + 1))
    rows = []
    for a, b in zip(first[:-1], first[1:]):
        place, count = np.unique(places[order[a:b]], return_counts=True)
        rows.append((np.r_[place, _PLACES], np.r_[count / max(1, b - a), 0.1]))  # the last place is the intercept
    share = np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    pull, seen = np.zeros(_PLACES + 1), np.zeros(_PLACES + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        held = np.maximum(np.abs(z) - l1 * (at < _PLACES), 0)
        return -np.sign(z) * held / ((0.1 + np.sqrt(seen[at])) / rate + l2)

    shuffled = np.random.default_rng(0)
    for _ in range(rounds):
        for k in shuffled.permutation(len(rows)):
            at, x = rows[k]
            w = weights(at)
            g = share[k] * (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - good[k]) * x
            grown = seen[at] + g * g
            pull[at] += g - (np.sqrt(grown) - np.sqrt(seen[at])) / rate * w
            seen[at] = grown
    found = weights(np.arange(_PLACES + 1))
    kept = np.flatnonzero(found[:-1])
    return Scorer(kept.astype(np.int32), found[kept], float(found[-1] * 0.1))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: one in four, by a checksum of its id. One without an id is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def fit_on_labels(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Scorer:
    """Fit a scorer on at most ``size`` documents of each quality (0 or 1 in ``labels``) that aren't held out."""
    sample = labelled_sample(docs, labels.where(~held_out()), "quality", size)
    return fit_in_task(sample, lambda rows: fit(rows["text"], rows["label"].to_numpy() == 1))


def scored(docs: DataFrame, scorer: Scorer, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score whole texts: doc_id and score (0 to 1, higher is better), one row per row of ``docs``.

    Only the id and the text are read, so other columns may have any names. A null text scores like
    an empty one, which has the score of the intercept alone. Equal texts score alike.
    """
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(scorer)  # at most 2**20 weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value.dense()
        for batch in slices(batches, "text"):
            found = _score(Words(batch["text"], NOT_SPACE, lower=True), weights, model.value.intercept)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(found)})

    return given.mapInArrow(score, T.StructType([given.schema["doc_id"]]).add("score", "double"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document of a data folder, learnt from its labels."""
    docs = table(spark, data_dir, "documents")
    found = scored(docs, fit_on_labels(docs, table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= KEEP, 1).otherwise(0).alias("predicted"))
