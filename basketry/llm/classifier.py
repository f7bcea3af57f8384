"""A document quality score from a factorisation machine.

A document is a sparse vector of hashed words, of steps of text statistics
(symbols, line and word lengths, repetition) and of its recorded length.  The
machine weighs each feature and every pair of features, the pairs through
low-rank factors, so that pairs it has not seen together still count.  With
the sum-of-squares identity all pairs cost one pass over the features.

It learns on a bounded sample of labelled documents and then scores all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import run_hashes, text_chunks, word_hashes
from basketry.llm.text import fold_of

WORD_FEATURES = 1 << 15
STEPS = 16
STATISTICS = 8
N_FEATURES = WORD_FEATURES + STEPS * STATISTICS
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)

Sparse = tuple[np.ndarray, np.ndarray, np.ndarray]  # feature, value, entries before each document


def features(data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> Sparse:
    """Features of a chunk of texts; ``lengths`` are their recorded lengths, NaN if unknown.

    Word counts are scaled to length 1 for each document, and each statistic
    sets one feature.
    """
    n = len(offsets) - 1
    hashes, before = word_hashes(data, offsets)
    runs, runs_before = run_hashes(hashes, before, 5)
    n_words, n_bytes = np.maximum(np.diff(before), 1), np.maximum(np.diff(offsets), 1)
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    doc = np.repeat(np.arange(n), np.diff(before))
    keys, counts = np.unique(doc * WORD_FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    doc, word = keys // WORD_FEATURES, keys % WORD_FEATURES
    norm = np.sqrt(np.bincount(doc, counts.astype(float) ** 2, minlength=n))
    share = [
        8 * per_text(SYMBOL[data]) / n_bytes,
        4 * per_text(UPPER[data]) / n_bytes,
        4 * per_text(DIGIT[data]) / n_bytes,
        n_bytes / n_words / 16,
        np.bincount(doc, minlength=n) / n_words,
        1 - count_different(runs, runs_before) / np.maximum(np.diff(runs_before), 1),
        np.log2(1 + n_words / (1 + per_text(data == 10))) / 12,
        np.where(np.isnan(lengths), 0, 1 + np.log2(1 + np.nan_to_num(np.maximum(lengths, 0)))) / 24,
    ]
    steps = np.clip(np.array(share) * STEPS, 0, STEPS - 1).astype(np.int64)
    at = WORD_FEATURES + np.arange(STATISTICS)[:, None] * STEPS + steps
    doc = np.concatenate([doc, np.tile(np.arange(n), STATISTICS)])
    feature = np.concatenate([word, at.ravel()])
    value = np.concatenate([counts / norm[keys // WORD_FEATURES], np.full(at.size, 0.5)])
    order = np.argsort(doc, kind="stable")
    return feature[order], value[order], np.searchsorted(doc[order], np.arange(n + 1))


def count_different(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How many different values each text has."""
    doc = np.repeat(np.arange(len(before) - 1), np.diff(before))
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    new = np.append(True, (np.diff(values) != 0) | (np.diff(doc) != 0))[: len(values)]
    return np.bincount(doc[new], minlength=len(before) - 1)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def sums(self, x: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function, and the factor sums of each document."""
        feature, value, before = x
        scaled = self.factors[feature] * value[:, None]
        total = np.add.reduceat(scaled, before[:-1])
        pairs = (total**2 - np.add.reduceat(scaled**2, before[:-1])).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[feature] * value, before[:-1]) + pairs, total

    def score(self, x: Sparse) -> np.ndarray:
        """The probability of label 1 for each document."""
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0], -30, 30)))


def fitted(documents: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 8, epochs: int = 5, batch: int = 32, rate: float = 0.1) -> FactorisationMachine:
    """Fit to ``feature, value, label`` of labelled documents by adaptive gradient steps.

    Without documents of both labels the machine gives their share, or one half.
    """
    random = np.random.default_rng(0)
    labels = np.array([label for _, _, label in documents], float)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(N_FEATURES), np.zeros((N_FEATURES, rank)))
    if len(set(labels)) < 2:
        return machine
    machine.factors = random.normal(0, 0.02, (N_FEATURES, rank))
    seen_w, seen_f = np.full(N_FEATURES, 1e-3), np.full((N_FEATURES, rank), 1e-3)
    for _ in range(epochs):
        order = random.permutation(len(documents))
        for chosen in np.split(order, range(batch, len(order), batch)):
            feature, value = (np.concatenate([documents[i][k] for i in chosen]) for k in (0, 1))
            before = np.concatenate([[0], np.cumsum([len(documents[i][0]) for i in chosen])])
            raw, total = machine.sums((feature, value, before))
            error = np.repeat((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen), np.diff(before))
            touched, at = np.unique(feature, return_inverse=True)
            step_w = np.bincount(at, error * value) + 1e-5 * machine.weights[touched]
            slope = (error * value)[:, None] * (np.repeat(total, np.diff(before), axis=0) - machine.factors[feature] * value[:, None])
            step_f = np.stack([np.bincount(at, column) for column in slope.T], axis=1) + 1e-5 * machine.factors[touched]
            seen_w[touched] += step_w**2
            seen_f[touched] += step_f**2
            machine.weights[touched] -= rate * step_w / np.sqrt(seen_w[touched])
            machine.factors[touched] -= rate * step_f / np.sqrt(seen_f[touched])
    return machine


def batch_features(batch: pa.RecordBatch) -> Iterator[tuple[int, Sparse]]:
    """Features by chunk from the columns ``text, n_chars`` at places 1 and 2."""
    lengths = np.array([np.nan if x is None else x for x in batch.column(2).to_pylist()], float)
    for first, data, offsets in text_chunks(batch.column(1)):
        yield first, features(data, offsets, lengths[first : first + len(offsets) - 1])


def training_rows(documents: DataFrame, labels: DataFrame, limit: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features and labels of up to ``limit`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & (fold_of(F.col("doc_id")) != 0))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(limit)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, (feature, value, before) in batch_features(batch):
                rows = range(len(before) - 1)
                part = lambda x, i: x[before[i] : before[i + 1]].tobytes()
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, len(rows)),
                        pa.array([part(feature.astype(np.int32), i) for i in rows], pa.binary()),
                        pa.array([part(value.astype(np.float32), i) for i in rows], pa.binary()),
                        batch.column(3).slice(first, len(rows)),
                    ],
                    ["doc_id", "feature", "value", "quality"],
                )

    # At most ``limit`` narrow rows, so the broadcast has a fixed bound.  Of rows that
    # share an id one is learned from, so as many come to the driver at most.
    one = F.min(F.struct("feature", "value", "quality")).alias("r")
    rows = (
        documents.select("doc_id", "text", F.col("n_chars").cast("double"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "n_chars", "quality")
        .mapInArrow(extract, "doc_id long, feature binary, value binary, quality int")
        .groupBy("doc_id")
        .agg(one)
        .select("r.*")
        .collect()
    )
    return [(np.frombuffer(r[0], np.int32), np.frombuffer(r[1], np.float32).astype(float), r[2]) for r in rows]


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = 4000) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability that ``labels.quality`` is 1, and
    ``predicted`` is 1 from ``threshold`` on.  Documents in fold 0 of five
    (``held_out``) are never learned from.  At most ``sample`` labelled
    documents are.  Null and empty texts get a score from their missing words;
    repeated rows are all scored; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fitted(training_rows(documents, labels, sample)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(x) for _, x in batch_features(batch)]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate([*scores, np.empty(0)]))], ["doc_id", "score"])

    return (
        documents.select("doc_id", "text", F.col("n_chars").cast("double"))
        .mapInArrow(score, "doc_id long, score double")
        .select(
            "doc_id",
            (fold_of(F.col("doc_id")) == 0).alias("held_out"),
            "score",
            (F.col("score") >= threshold).cast("int").alias("predicted"),
        )
    )
