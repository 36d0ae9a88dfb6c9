"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic texts are the only examples with a label; all other training texts count as unlabelled, toxic ones
among them.  With the share of toxic texts (the class prior) known, the risk over clean texts is the risk over
unlabelled texts less the toxic part of it.  Where that estimate turns negative, the model has begun to memorise
its examples, and training steps back.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlab.llm.batches import slices, utf8, words_of

#: The classifier is fitted on so many texts at most, spread evenly by a hash of doc_id; all texts are scored.
MOST_TOXIC, MOST_UNLABELLED = 2000, 6000
#: A feature counts from so many toxic texts on, however small a share of them that is.
LEAST_TEXTS = 3
#: Added to a feature's toxic and clean texts, so that one without clean texts isn't taken for certain.
SMOOTHING = 0.05
#: Weight of the squared coefficients in the risk.
PENALTY = 1e-4
#: Lengths of the beginnings of words that are features too, in bytes.
BEGINNINGS = (4, 5)
THRESHOLD = 0.7


def features(text: bytes) -> list[int]:
    """XXH64 hashes of a text's distinct words and of their beginnings, which inflected forms share."""
    words = set(words_of(text))
    begun = {w[:n] + b"-" for n in BEGINNINGS for w in words}
    return list(map(xxhash.xxh64_intdigest, words | begun))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Classifier:
    """A linear model over the distinct features of a text."""

    weights: dict[int, float]
    bias: float

    def score(self, text: bytes) -> float:
        get = self.weights.get
        return float(_sigmoid(self.bias + sum(get(h, 0.0) for h in features(text))))


def _log_odds(is_toxic: np.ndarray, row: np.ndarray, word: np.ndarray, prior: float) -> np.ndarray:
    """How much likelier each feature is in toxic than in clean texts, as a logarithm; below 0 if it speaks for clean.

    Clean shares are those of unlabelled texts less the toxic part.
    """
    toxic, other = is_toxic.sum(), (~is_toxic).sum()
    in_toxic, in_other = np.bincount(word, is_toxic[row]) / toxic, np.bincount(word, ~is_toxic[row]) / other
    in_clean = np.maximum(0, (in_other - prior * in_toxic) / (1 - prior))
    return np.log((toxic * in_toxic + SMOOTHING) / (toxic * in_clean + SMOOTHING))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200,
          rate: float = 0.05) -> Classifier:
    """Fit a classifier to texts given as arrays of distinct features; ``prior`` is the share of toxic texts.

    Minimises prior * R(toxic as 1) + max(0, R(unlabelled as 0) - prior * R(toxic as 0)) with logistic loss, by
    Adam over all texts.  A feature's value is its log odds, so that rare signs of toxic texts weigh as much as
    common ones and words of all texts next to nothing; a penalty on the coefficients keeps them small.
    """
    prior = min(max(prior, 1e-3), 0.999)
    bias = np.log(prior / (1 - prior))
    if not toxic or not unlabelled:
        return Classifier({}, float(bias))
    hashes, texts_with = np.unique(np.concatenate(toxic), return_counts=True)
    hashes = hashes[texts_with >= LEAST_TEXTS]
    if not len(hashes):
        return Classifier({}, float(bias))
    # Text by text, so that no second copy of all features is held in memory.
    found = []
    for text in toxic + unlabelled:
        at = np.minimum(np.searchsorted(hashes, text), len(hashes) - 1)
        found.append(at[hashes[at] == text])
    n = len(found)
    row, at = np.repeat(np.arange(n), [len(f) for f in found]), np.concatenate(found)
    del found
    is_toxic = np.arange(n) < len(toxic)
    odds = _log_odds(is_toxic, row, at, prior)
    weights = np.zeros(len(hashes) + 1)
    weights[-1] = bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logit = weights[-1] + np.bincount(row, (weights[:-1] * odds)[at], n)
        p = _sigmoid(logit)
        # Logistic loss of a text as clean; its derivative is p.
        as_clean = np.logaddexp(0, logit)
        clean_risk = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        clean_slope = np.where(is_toxic, -prior * p / len(toxic), p / len(unlabelled))
        slope = np.where(is_toxic, prior * (p - 1) / len(toxic), 0) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(at, slope[row], len(hashes)) * odds, slope.sum())
        if clean_risk >= 0:
            gradient[:-1] += PENALTY * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Classifier(dict(zip(hashes.tolist(), (weights[:-1] * odds).tolist())), float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are kept for testing."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from ``labels`` (doc_id, toxic) of documents that aren't held out; null labels don't count."""
    known = (labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id")
             .agg(F.max("toxic").alias("toxic")))
    totals = known.agg(F.avg("toxic")).first()
    order = [F.xxhash64(F.lit(7), "doc_id"), F.col("doc_id")]
    toxic = known.filter("toxic = 1").orderBy(*order).limit(MOST_TOXIC).select("doc_id", F.lit(True).alias("is_toxic"))
    others = (docs.select("doc_id").filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .orderBy(*order).limit(MOST_UNLABELLED).select("doc_id", F.lit(False).alias("is_toxic")))
    chosen = F.broadcast(toxic.unionAll(others))

    def extract(batches):
        for batch in slices(batches):
            hashes = [np.array(features(t), "u8").tobytes() for t in utf8(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("is_toxic"), pa.array(hashes, pa.binary())], ["is_toxic", "hashes"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "is_toxic")
            .mapInArrow(extract, "is_toxic boolean, hashes binary").collect())
    # Copies of a text would count its words again and again.
    split = {flag: sorted({bytes(r.hashes) for r in rows if r.is_toxic == flag}) for flag in (True, False)}
    return train(*[[np.frombuffer(h, "u8") for h in split[flag]] for flag in (True, False)], prior=totals[0] or 0.0)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from the threshold on) of each row of ``docs``.

    Scores depend on the whole text alone; a null or empty text gets the score of a text without any
    known feature.  Other columns are not read.
    """
    def run(batches):
        for batch in slices(batches):
            found = [classifier.score(t) for t in utf8(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that a classifier learned from ``labels`` calls toxic; columns stay as they are."""
    classifier = fit(docs, labels)

    def run(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array([classifier.score(t) < THRESHOLD for t in utf8(batch)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
