"""A toxicity score from logistic regression over hashed word pairs.

Features are words, pairs of neighbours and pairs with one word between them,
hashed into ``BUCKETS``. The follow-the-regularised-leader (FTRL-proximal)
learner gives every feature its own learning rate, and its L1 term sets the
weight of uninformative features to exactly zero, so the model is a small array
that every scoring task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.hashing import mixed, texts, word_hashes

BUCKETS = 1 << 20
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Training rows of one learner. The weights of all learners are averaged.
LEARNER_ROWS = 5_000
#: Rows that must hold a feature; rarer ones would only tell single texts apart.
LEAST_ROWS = 3
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def features(text: bytes) -> np.ndarray:
    """The buckets of all words, pairs and skip pairs; some repeat."""
    words = word_hashes(text)
    pairs, skips = words[:-1] * _PAIR + words[1:], words[:-2] * _SKIP + words[2:]
    return (mixed(np.concatenate([words, pairs, skips])) & np.uint64(BUCKETS - 1)).astype(np.int64)


def fit(rows: list[np.ndarray], labels: list[int], alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.0, epochs: int = 4) -> np.ndarray:
    """Weights for each bucket and, last, the bias, fitted row by row."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    rows = [np.unique(x) for x in rows]
    common = np.bincount(np.concatenate([*rows, np.zeros(0, np.int64)]), minlength=BUCKETS) >= LEAST_ROWS
    rows = [np.append(x[common[x]], BUCKETS) for x in rows]

    free = np.full(BUCKETS + 1, l1)
    free[BUCKETS] = 0

    def weights(i: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[i]) <= free[i], 0, (np.sign(z[i]) * free[i] - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for epoch in range(epochs):
        for k in np.random.Generator(np.random.PCG64(epoch)).permutation(len(rows)):
            i = rows[k]
            w = weights(i)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            rate = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / alpha
            z[i] += gradient - rate * w
            n[i] += gradient**2
    return weights(slice(None))


def _learn(group: pa.Table) -> pa.Table:
    order = np.argsort(group.column("doc_id").to_numpy(), kind="stable")
    group = group.take(pa.array(order))
    weights = fit([features(x) for x in texts(group.column("text").combine_chunks())], group.column("label").to_pylist())
    at = np.flatnonzero(weights)
    return pa.table({"feature": at, "weight": weights[at]})


def train(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights fitted on the documents that ``labels`` (``doc_id``, ``label`` 0
    or 1) names. Of more than ``most_rows`` labels, those with the least hash
    are used. Rows without a doc_id, text or label are left out; without any
    rows all weights are zero."""
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    rows = docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    learners = max(1, round(sample.count() / LEARNER_ROWS))
    learner = F.pmod(F.xxhash64("doc_id", F.lit("learner")), F.lit(learners))
    found = rows.groupBy(learner.alias("learner")).applyInArrow(_learn, "feature long, weight double")
    weights = np.zeros(BUCKETS + 1)
    for row in found.groupBy("feature").agg((F.sum("weight") / learners).alias("weight")).toLocalIterator():
        weights[row["feature"]] = row["weight"]
    return weights


def _score(weights: np.ndarray):
    used = weights != 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in texts(batch.column("text")):
                found = features(text)
                sums.append(weights[np.unique(found[used[found]])].sum() + weights[BUCKETS])
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run


def toxicity_scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id`` and
    ``score`` from 0 to 1, higher for likelier toxic texts. Null and empty
    texts get the score of a text without features."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(weights.astype(np.float32)), "doc_id long, score double")
