"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Labels are known for whole documents only. So the words and word beginnings that set toxic
documents apart are looked for first; they label the words of a bounded sample. The field learns from these words: it
has two states (clean, toxic), weights for a word and its beginnings, and weights for the step
from state to state. Forward-backward gives each word's probability, and a logistic curve fitted
on the sample turns a document's highest and summed probabilities into its score.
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
from tastemap.llm.words import ALPHANUMERIC, Words, mix, slices, windows

#: Documents of each label that a model is fitted on.
SAMPLE = 1000

#: Words per chain; longer texts are several chains.
CHAIN = 64

_BEGINNINGS = (3, 4, 5, 6, 7)
_BITS = 21


def _features(words: Words) -> np.ndarray:
    """For each word, the places of its weights: of the word itself and of its beginnings.

    A beginning that a word goes on from is another feature than the word that ends there.
    """
    ends = [words.end, *(np.minimum(words.end, words.start + k) for k in _BEGINNINGS)]
    mask = np.uint64((1 << _BITS) - 1)
    return np.stack([((words.fingerprints(words.start, end) + (end < words.end)) & mask).astype(np.int32) for end in ends])


class _Chains:
    """The words of some texts as rows of at most ``CHAIN`` words each."""

    def __init__(self, counts: np.ndarray):
        rows = -(-counts // CHAIN)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.row = np.repeat(np.cumsum(rows) - rows, counts) + within // CHAIN
        self.column = within % CHAIN
        self.size = int(rows.sum())
        self.length = np.bincount(self.row, minlength=self.size)

    def probabilities(self, odds: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being toxic, and the expected number of steps between states.

        ``odds`` are the words' log-odds by their own weights, ``step`` the 2 x 2 log-weights.
        """
        e, a = np.ones((CHAIN, self.size)), np.exp(step)
        e[self.column, self.row] = np.exp(np.clip(odds, -30, 30))
        forward, backward = np.empty((2, CHAIN, self.size)), np.ones((2, CHAIN, self.size))
        clean, toxic = np.ones(self.size), e[0]
        for k in range(CHAIN):
            if k:
                clean, toxic = clean * a[0, 0] + toxic * a[1, 0], (clean * a[0, 1] + toxic * a[1, 1]) * e[k]
            total = clean + toxic
            clean, toxic = forward[:, k] = clean / total, toxic / total
        steps = np.zeros((2, 2))
        for k in range(CHAIN - 2, -1, -1):
            inside = k + 1 < self.length
            after = np.stack([backward[0, k + 1], backward[1, k + 1] * e[k + 1]])
            here = a @ after
            both = forward[:, k][:, None] * a[:, :, None] * after[None]
            steps += (both / both.sum((0, 1)))[:, :, inside].sum(2)
            backward[:, k] = np.where(inside, here / here.sum(0), 1)
        both = forward * backward
        return (both[1] / both.sum(0))[self.column, self.row], steps


@dataclass
class Tagger:
    """A fitted field and the curve that scores documents."""

    weights: np.ndarray
    step: np.ndarray
    curve: np.ndarray

    def tag(self, words: Words) -> np.ndarray:
        """Each word's probability of being toxic."""
        odds = self.weights[_features(words)].sum(0) + self.weights[-1]
        return _Chains(words.counts()).probabilities(odds, self.step)[0]

    def score(self, words: Words, p: np.ndarray) -> np.ndarray:
        """Each text's score from 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(_summary(words, p) @ self.curve, -30, 30)))


def _summary(words: Words, p: np.ndarray) -> np.ndarray:
    """Per text: one, the highest probability, and the log-odds of all words that are toxic rather than not."""
    some, first = words.counts() > 0, words.first[:-1]
    high = np.where(some, np.maximum.reduceat(np.r_[p, 0], first), 0)
    odds = np.where(p > 0.5, np.log(np.maximum(p, 0.5) / np.maximum(1 - p, 1e-6)), 0)
    total = np.where(some, np.add.reduceat(np.r_[odds, 0], first), 0)
    return np.stack([np.ones(len(high)), high, np.log1p(total)], 1)


def _different(words: Words) -> np.ndarray:
    """Texts that are no near copies of an earlier one: copies mostly share their smallest runs of words."""
    runs, keep, seen = windows(words.code, 4), [], set()
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        own = runs[a:b - 3] if b - a > 3 else words.code[a:b]
        least = {(k, int(mix(own ^ np.uint64(k)).min())) for k in range(4)} if len(own) else set()
        keep.append(not least & seen)
        seen |= least
    return np.array(keep, bool)


def _markers(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features that set toxic texts apart.

    These are the ones that many toxic and hardly any clean texts have, and then, one by one, those
    that explain the most of the toxic texts left. Where one word proves nothing, because clean texts
    have a few like it, the features count that a text has in two words or more.
    """
    pairs, times = np.unique(features.astype(np.int64) * len(toxic) + text, return_counts=True)
    found, explained, weight = [], np.zeros(len(toxic), bool), 5 * toxic.sum() / (~toxic).sum()
    for often in (1, 2):
        feature, owner = pairs[times >= often] // len(toxic), pairs[times >= often] % len(toxic)
        clean = np.bincount(feature[~toxic[owner]], minlength=1 << _BITS)
        left = toxic[owner] & ~explained[owner]
        count = np.bincount(feature[left], minlength=1 << _BITS)
        if often == 1:
            found += np.flatnonzero((count >= max(20, 0.03 * toxic.sum())) & (count >= 50 * clean)).tolist()
            explained[owner[np.isin(feature, found)]] = True
        while True:
            left = toxic[owner] & ~explained[owner]
            gain = np.bincount(feature[left], minlength=1 << _BITS) - weight * clean
            best = int(gain.argmax())
            if gain[best] < max(5, toxic.sum() // 200):
                break
            found.append(best)
            explained[owner[feature == best]] = True
    return np.array(found, np.int64)


def _climb(gradient, start: np.ndarray, rounds: int, rate: float) -> np.ndarray:
    """Follow a gradient upwards, with a step for each weight that shrinks as it moves."""
    weights, seen = start.astype(float), np.full(start.shape, 1e-6)
    for _ in range(rounds):
        g = gradient(weights)
        seen += g * g
        weights += rate * g / np.sqrt(seen)
    return weights


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 40) -> Tagger:
    """Fit a tagger on texts and their labels. Without texts of both kinds it finds nothing toxic."""
    toxic, size = np.asarray(toxic, bool), (1 << _BITS) + 1
    nothing = Tagger(np.r_[np.zeros(size - 1), -30.0], np.zeros((2, 2)), np.array([-5.0, 5.0, 0.0]))
    if toxic.all() or not toxic.any():
        return nothing
    words = Words(texts, ALPHANUMERIC, lower=True)
    different = _different(words)
    if not different.all():
        return fit(texts.filter(pa.array(different)), toxic[different], rounds)
    features, text = _features(words), words.text_of()
    marked = np.isin(features, _markers(features, text, toxic)).any(0) & toxic[text]
    if not marked.any():
        return nothing
    # the chains with marked words or words that begin like them, and some of the others
    chains = _Chains(words.counts())
    with_marks = np.bincount(chains.row[marked], minlength=chains.size) > 0
    alike = np.isin(features[3], features[3][marked])
    chosen = np.bincount(chains.row[alike], minlength=chains.size) > 0
    others = np.flatnonzero(~chosen)
    chosen[others[::max(1, len(others) // (2 * with_marks.sum()))]] = True
    used = chosen[chains.row]
    places, x = np.unique(features[:, used], return_inverse=True)
    x, y, last = x.reshape(len(features), -1), marked[used], len(places)
    lengths = chains.length[chosen]
    some = _Chains(lengths)
    joined = (some.row[1:] == some.row[:-1])
    seen = np.bincount(2 * y[:-1][joined] + y[1:][joined], minlength=4).reshape(2, 2)

    def gradient(w: np.ndarray) -> np.ndarray:
        p, steps = some.probabilities(w[x].sum(0) + w[last], w[last + 1:].reshape(2, 2))
        by_feature = np.bincount(x.ravel(), np.broadcast_to(y - p, x.shape).ravel(), minlength=last)
        return np.r_[by_feature, (y - p).sum(), (seen - steps).ravel()] - 0.01 * w

    w = _climb(gradient, np.r_[np.zeros(last), -3.0, np.zeros(4)], rounds, 0.5)
    weights = np.zeros(size, np.float32)
    weights[places], weights[-1] = w[:last], w[last]
    tagger = Tagger(weights, w[last + 1:].reshape(2, 2), np.zeros(3))
    summary = _summary(words, tagger.tag(words))
    balance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    tagger.curve = _climb(lambda c: summary.T @ ((toxic - 1 / (1 + np.exp(-summary @ c))) * balance) - 0.1 * c, np.zeros(3), 400, 0.3)
    return tagger


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Fit a tagger on at most ``SAMPLE`` toxic and as many clean documents that aren't held out.

    ``labels`` has doc_id and toxic (0 or 1). The field is fitted in one task, on the sample that
    :func:`tastemap.llm.fitting.labelled_sample` describes.
    """
    sample = labelled_sample(docs, labels.where(~held_out()), "toxic", SAMPLE)
    return fit_in_task(sample, lambda rows: fit(rows["text"], rows["label"].to_numpy() == 1))


def toxic_spans(docs: DataFrame, tagger: Tagger, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """Score whole texts and tell where their toxic words are.

    Returns one row per document: doc_id, score (0 to 1), span_from and span_to (character positions
    of the words that are toxic rather than not, ends excluded), and with ``carry`` the whole row as
    the struct ``document``, and the text. A null text has no words and gets the score of an empty one.
    """
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("document")] if carry else []
    given = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *row)
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    spans = T.ArrayType(T.LongType())
    schema = T.StructType([given.schema["doc_id"], *([given.schema["text"], given.schema["document"]] if carry else [])])
    schema = schema.add("score", "double").add("span_from", spans).add("span_to", spans)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch["text"], ALPHANUMERIC, lower=True)
            p = model.value.tag(words)
            hit = np.flatnonzero(p > 0.5)
            owner = words.text_of()[hit]
            before = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)] if len(hit) else np.zeros(1, int)
            base = before[words.bounds[owner]]
            offsets = pa.array(np.r_[0, np.cumsum(np.bincount(owner, minlength=batch.num_rows))], pa.int32())
            out = {name: batch[name] for name in schema.names if name in batch.schema.names}
            out["score"] = pa.array(model.value.score(words, p))
            for name, at in (("span_from", words.start), ("span_to", words.end)):
                out[name] = pa.ListArray.from_arrays(offsets, pa.array(before[at[hit]] - base, pa.int64()))
            yield pa.record_batch(out)

    return given.mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of every document of a data folder, learnt from its labels."""
    docs = table(spark, data_dir, "documents")
    found = toxic_spans(docs, fit_on_labels(docs, table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
