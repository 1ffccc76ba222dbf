"""Text quality by a factorisation machine.

Inputs are the hashed words of a text, statistics of its structure and its
length.  The machine adds a weight for each input and, for each pair of
inputs, the inner product of two short vectors; the sum over all pairs is
taken in linear time as half the difference between the square of the sum
and the sum of the squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 14
N_STATS = 14
LOWER, UPPER, DIGIT = (np.arange(*map(ord, x)) for x in ("a{", "A[", "0:"))
MARKS = np.array([i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,'\"-"])


def features(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of a text's distinct words, and its structure statistics."""
    text = text or b""
    words = text.split()
    distinct = set(text.lower().split())
    buckets = np.fromiter({zlib.crc32(w) % WORD_BUCKETS for w in distinct}, np.int32)
    lines = [x for x in text.split(b"\n") if x.strip()]
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n, n_words = max(len(text), 1), max(len(words), 1)
    marks = count[MARKS]
    stats = [
        np.log1p(len(text)) / 10,
        np.log1p(len(lines)) / 5,
        len(words) / n,
        count[LOWER].sum() / n,
        count[UPPER].sum() / n,
        count[DIGIT].sum() / n,
        count[128:].sum() / n,
        marks.sum() / n_words,
        marks.max() / n_words,
        (count[ord(".")] + count[ord(",")]) / n_words,
        len(distinct) / n_words,
        len(set(lines)) / max(len(lines), 1),
        max(map(len, lines), default=0) / n,
        float(not words),
    ]
    return buckets, np.array(stats, np.float32)


@dataclass
class FactorisationMachine:
    """Weights and vectors: first the word buckets, then the statistics."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def inputs(self, buckets: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes and values of a text's inputs; its words together have length 1."""
        scaled = np.clip((stats - self.mean) / self.spread, -8, 8)
        words = np.full(len(buckets), 1 / np.sqrt(max(len(buckets), 1)), np.float32)
        return np.concatenate([buckets, WORD_BUCKETS + np.arange(N_STATS)]), np.concatenate([words, scaled])

    def log_odds(self, index: np.ndarray, value: np.ndarray) -> float:
        scaled = self.vectors[index] * value[:, None]
        total = scaled.sum(axis=0)
        return float(self.bias + self.weights[index] @ value + (total @ total - (scaled * scaled).sum()) / 2)

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.log_odds(*self.inputs(*features(text))), -30, 30))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 4, epochs: int = 12, seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad, one text at a time in a seeded order, with the rarer class weighted up to a third.

    ``rows`` hold word buckets, statistics and the label.  Without rows every
    text scores one half.
    """
    rng = np.random.default_rng(seed)
    size = WORD_BUCKETS + N_STATS
    stats = np.array([r[1] for r in rows], np.float32).reshape(-1, N_STATS)
    mean, spread = (stats.mean(0), stats.std(0) + 1e-3) if rows else (np.zeros(N_STATS), np.ones(N_STATS))
    model = FactorisationMachine(
        0.0, np.zeros(size, np.float32), rng.normal(0, 0.02, (size, rank)).astype(np.float32), mean, spread
    )
    inputs = [(*model.inputs(r[0], r[1]), r[2]) for r in rows]
    share = np.array([1 - np.mean([r[2] for r in rows]), np.mean([r[2] for r in rows])]) if rows else np.ones(2)
    importance = np.maximum(1, (1 / 3) / np.maximum(share, 1e-3)).clip(max=5)
    square_w, square_v, square_b = np.full(size, 1e-2, np.float32), np.full((size, rank), 1e-2, np.float32), 1e-2
    for _ in range(epochs):
        for i in rng.permutation(len(inputs)):
            index, value, label = inputs[i]
            error = (1 / (1 + np.exp(-np.clip(model.log_odds(index, value), -30, 30))) - label) * importance[label]
            vectors = model.vectors[index]
            scaled = vectors * value[:, None]
            by_weight = error * value + 1e-5 * model.weights[index]
            by_vector = error * value[:, None] * (scaled.sum(axis=0) - scaled) + 1e-4 * vectors
            square_w[index] += by_weight**2
            square_v[index] += by_vector**2
            square_b += error**2
            model.weights[index] -= 0.1 * by_weight / np.sqrt(square_w[index])
            model.vectors[index] -= 0.03 * by_vector / np.sqrt(square_v[index])
            model.bias -= 0.1 * error / np.sqrt(square_b)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000) -> FactorisationMachine:
    """Fit on labelled documents: ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; other rows are ignored).

    At most ``max_labelled`` rows, chosen by a hash of the id, are used, and
    only their features reach the driver; equal texts count once.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array([x[0] for x in found], pa.list_(pa.int32())),
                    pa.array([x[1] for x in found], pa.list_(pa.float32())),
                    batch.column("label"),
                ],
                ["key", "buckets", "stats", "label"],
            )

    rows = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select(F.xxhash64("text").alias("key"), "text", "label")
        .mapInArrow(run, "key bigint, buckets array<int>, stats array<float>, label int")
        .toArrow()
    )
    distinct = {k: i for i, k in enumerate(rows.column("key").to_pylist())}
    buckets, stats, label = (rows.column(c).to_pylist() for c in ("buckets", "stats", "label"))
    order = [i for _, i in sorted(distinct.items())]  # the same however the tasks ended
    return fit([(np.array(buckets[i], np.int32), np.array(stats[i], np.float32), label[i]) for i in order])


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the probability that the whole text is of good quality.

    Null and empty texts are scored as texts without words.  Repeated rows
    are scored each; other columns are not read.
    """
    schema = docs.select("doc_id", F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], schema.names)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
