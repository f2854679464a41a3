"""Text quality learned from labelled documents with subword embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.llm.ngrams import hashed_ngrams, ngram_counts, row_sums
from ledgerworks.llm.texts import text_blocks, text_or_empty

BUCKET_BITS = 17
DIMENSIONS = 8
EPOCHS = 8
LEARNING_RATE = 0.5

# Labelled texts of each class that the model learns from, whatever their number.
SAMPLE_PER_CLASS = 1500

FOLDS = 5
KEEP_SCORE = 0.3


def train(rows: list[tuple[int, np.ndarray, np.ndarray]], bits: int = BUCKET_BITS, seed: int = 7) -> tuple[np.ndarray, float]:
    """One weight per bucket, and a bias, from ``(label, buckets, counts)`` rows.

    A document is the mean of its n-grams' vectors, and a softmax over two
    outputs reads it; vectors and outputs are learned together by stochastic
    gradient descent. As the outputs are linear in the mean, the difference of
    the two is a mean of one number per bucket, which is what scoring needs.
    Without examples of both labels all weights are 0.
    """
    if len({label for label, _, _ in rows}) < 2:
        return np.zeros(1 << bits), 0.0
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << bits, DIMENSIONS)).astype(np.float32)
    outputs, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    shares = [(counts / max(counts.sum(), 1)).astype(np.float32) for _, _, counts in rows]
    steps = EPOCHS * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = random.permutation(len(rows))
        k = order[step % len(rows)]
        label, buckets, _ = rows[k]
        rate = LEARNING_RATE * (1 - step / steps)
        mean = shares[k] @ vectors[buckets]
        raised = np.exp(mean @ outputs + bias - (mean @ outputs + bias).max())
        error = raised / raised.sum()
        error[label] -= 1
        back = outputs @ error
        outputs -= rate * np.outer(mean, error)
        bias -= rate * error
        # An n-gram's share of the mean is tiny, so its own step is larger.
        vectors[buckets] -= rate * 20 * np.outer(shares[k], back)
    return vectors @ (outputs[:, 1] - outputs[:, 0]).astype(np.float64), float(bias[1] - bias[0])


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """At most ``per_class`` training rows of either label, chosen by a hash of their id."""
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = None
    for value in (0, 1):
        some = known.where(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    rows = docs.select(F.col(doc_id).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), F.col("_key") == F.col("_id"))
    return [(int(r[0]), np.frombuffer(r[1], "<u4"), np.frombuffer(r[2], "<u4"))
            for r in ngram_counts(rows, "_label", "_text", BUCKET_BITS).collect()]


def score_texts(docs: DataFrame, weights: np.ndarray, bias: float, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` of every row: how likely label 1 is, from the whole text.

    A null text counts as empty; an empty text has no n-grams, and its score is
    what the bias alone gives.
    """
    bits = len(weights).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            total, count = np.zeros(rows.num_rows), np.zeros(rows.num_rows, np.int64)
            for buckets, first, last in hashed_ngrams(data, offsets, bits):
                total += row_sums(weights[buckets], first, last)
                count += last - first
            score = 1 / (1 + np.exp(-(total / np.maximum(count, 1) + bias)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(score)], names=["doc_id", "score"])

    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_or_empty(text).alias("text"))
            .mapInArrow(run, "doc_id bigint, score double"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every row of the stored ``documents`` table, learned from ``labels``.

    A fifth of the documents, by the CRC-32 of the id, is held out of training.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    weights, bias = train(labelled_sample(docs, labels.where(~held_out)))
    return score_texts(docs, weights, bias).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
