"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-pairs.

The model is a logistic regression fitted by follow-the-regularised-leader
with a rate per feature.  Its L1 penalty leaves few weights, which every task
gets as a pair of short arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.rows import add_columns, table, texts

HASH_BITS = 20
BIAS = 2**HASH_BITS
TRAINING_DOCUMENTS = 12_000
EPOCHS = 3
UNTAUGHT_BIAS = -3.0
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def features(text: str) -> np.ndarray:
    """Sorted feature numbers of a text: its words, neighbouring pairs, and pairs around one word."""
    words = text.encode("utf-8").lower().translate(None, PUNCTUATION).split()
    h = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = h[:-1] * np.uint32(0x9E3779B1) + h[1:]
    skips = h[:-2] * np.uint32(0x85EBCA77) + h[2:] * np.uint32(3)
    mixed = np.concatenate([h, pairs, skips]) * np.uint32(0xC2B2AE3D)
    return np.unique(mixed >> np.uint32(32 - HASH_BITS)).astype(np.int32)


class FollowTheLeader:
    """Logistic regression by FTRL-proximal updates, one example at a time.

    ``positive`` is the weight of examples with label 1, the rarer ones.
    """

    def __init__(self, rate: float = 1.0, beta: float = 1.0, l1: float = 16.0, l2: float = 1.0, positive: float = 3.0):
        self.rate, self.beta, self.l1, self.l2, self.positive = rate, beta, l1, l2, positive
        self.pull = np.zeros(BIAS + 1)
        self.squares = np.zeros(BIAS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        excess = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -excess / ((self.beta + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.append(found, BIAS)
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        error *= self.positive if label else 1.0
        before = self.squares[at]
        after = before + error * error
        self.pull[at] += error - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[at] = after


def train(examples: Iterable[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers with a weight, their weights, and the bias; without examples every text counts as harmless."""
    examples = list(examples)
    if not examples:
        return np.empty(0, np.int32), np.empty(0), UNTAUGHT_BIAS
    model = FollowTheLeader()
    for _ in range(epochs):
        for found, label in examples:
            model.learn(found, label)
    weights = model.weights()
    used = np.flatnonzero(weights[:BIAS])
    return used.astype(np.int32), weights[used], float(weights[BIAS])


def score(found: np.ndarray, model: tuple[np.ndarray, np.ndarray, float]) -> float:
    """The probability of label 1."""
    used, weights, bias = model
    total = bias
    if len(used) and len(found):
        at = np.minimum(np.searchsorted(used, found), len(used) - 1)
        total += weights[at][used[at] == found].sum()
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Broadcast:
    """A model of ``labels.toxic``, learnt from at most ``most`` labelled documents outside the held-out fifth.

    They are the first by a hash of their id.  An id with several labels
    counts as toxic if any says so; NULL labels and ids are left out.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).toPandas()
    )
    label_of = spark.sparkContext.broadcast(dict(zip(chosen["doc_id"].tolist(), chosen["toxic"].tolist(), strict=True)))
    ids = spark.createDataFrame(chosen[["doc_id"]], "doc_id long")
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")

    def make(batch):
        return [
            [label_of.value[i] for i in batch.column("doc_id").to_pylist()],
            [features(t).tobytes() for t in texts(batch)],
        ]

    rows = add_columns(sample, make, "label int, features binary", keep=["doc_id"]).toArrow().sort_by("doc_id")
    # A fixed shuffle by hash keeps runs of neighbouring ids apart.
    order = np.argsort([zlib.crc32(str(i).encode()) for i in rows["doc_id"].to_pylist()], kind="stable")
    found, label = rows["features"], rows["label"]
    examples = [(np.frombuffer(found[int(i)].as_buffer(), dtype=np.int32), label[int(i)].as_py()) for i in order]
    return spark.sparkContext.broadcast(train(examples))


def score_toxicity(docs: DataFrame, model: Broadcast, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` from each whole text; NULL counts as empty."""

    def make(batch):
        return [pa.array([score(features(t), model.value) for t in texts(batch)], type=pa.float64())]

    scored = add_columns(docs, make, "score double", keep)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of a data folder, by a model learnt from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
