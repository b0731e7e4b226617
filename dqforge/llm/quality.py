"""Text quality classifier: averaged hashed n-gram vectors and a softmax output, trained by numpy SGD.

Each word, word pair and run of four characters is hashed to one of ``BUCKETS``
vectors. A document is the average of its vectors, and a softmax layer turns
the average into the probabilities of bad (0) and good (1) text. Vectors and
output layer are learned together by stochastic gradient descent.

Training takes at most ``per_class`` labelled documents of each class, chosen
by a hash of their id; the classes' shares among all labels set the prior.
Scoring reads every text whole. Because the output is linear in the average,
each vector is reduced to one number before scoring, and tasks only look up and
average those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 17
DIM = 8
PER_CLASS = 1500
KEEP_AT = 0.7
#: Every average counts as many neutral vectors besides those of the text, so that a few words decide little.
NEUTRAL = 60
#: Characters that are hashed at once; longer texts are cut at white space where possible.
PIECE = 1 << 20

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _bucket(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD[0]
    return (h >> np.uint64(64 - 17)).astype(np.int64)


def features(text: str) -> Iterator[np.ndarray]:
    """Buckets of the words, word pairs and four-character runs of a text, piece by piece.

    A pair's bucket comes from the difference of its words' hashes, so any word that repeats itself falls into one.
    """
    at = 0
    while at < len(text):
        end = at + PIECE
        if end < len(text):
            end = text.rfind(" ", at + 1, end) if text.rfind(" ", at + 1, end) > 0 else end
        chars = np.frombuffer(f"  {text[at:end]}  ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        at = end
        runs = chars[:-3] * _ODD[0] + chars[1:-2] * _ODD[1] + chars[2:-1] * _ODD[2] + chars[3:] * _ODD[3]
        space = chars <= 32
        starts = np.flatnonzero(space[:-1] & ~space[1:])
        yield _bucket(runs)
        if len(starts):
            pairs = chars[:-1] * _ODD[2] + chars[1:] * _ODD[1]
            words = np.add.reduceat((pairs ^ (pairs >> np.uint64(29))) * _ODD[3], starts)
            yield _bucket(words)
            yield _bucket(words[1:] - words[:-1])


@dataclass
class Model:
    """One number per bucket and a bias: the log odds of good text are their average plus the bias."""

    weight: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, n = 0.0, 0
        for found in features(text or ""):
            total += float(self.weight[found].sum(dtype=np.float64))
            n += len(found)
        odds = self.bias + total / (n + NEUTRAL)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, prior: float,
          epochs: int = 12, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit vectors and output layer to (buckets, shares) bags of both classes.

    ``prior`` is the share of good text to assume in place of the share among ``labels``.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIM, 1 / DIM, (BUCKETS, DIM)).astype(np.float32)
    out, bias = np.zeros((DIM, 2), np.float32), np.zeros(2, np.float32)
    good = float(labels.mean()) if len(labels) else 0.0
    if 0 < good < 1:
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in rng.permutation(len(bags)):
                ids, share = bags[i]
                mean = share @ vectors[ids]
                logits = mean @ out + bias
                p = np.exp(logits - logits.max())
                error = p / p.sum()
                error[labels[i]] -= 1
                back = out @ error
                out -= step * np.outer(mean, error)
                bias -= step * error
                # Shares are small, so the vectors take a longer step than the output layer.
                vectors[ids] -= (step * 50 * share)[:, None] * back
        shift = np.log(prior / (1 - prior)) - np.log(good / (1 - good))
    else:
        shift = np.log(prior / (1 - prior))
    return Model((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0] + shift))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training, to measure the model on: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, shares = [], []
        for text in batch.column("text"):
            found, n = np.unique(np.concatenate([np.empty(0, np.int64), *features(text.as_py() or "")]),
                                 return_counts=True)
            ids.append(found.astype(np.int32).tobytes())
            shares.append((n / (n.sum() + NEUTRAL)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(ids, pa.binary()),
                                          pa.array(shares, pa.binary())], names=["doc_id", "label", "ids", "shares"])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Model:
    """Learn from the labelled documents that are not held out.

    A document labelled both good and bad counts as neither. With labels of one class
    or none, every text gets the same score: the smoothed share of good labels (0.9 without labels).
    """
    known = (labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("label"), F.max("quality").alias("most")).where("label = most")
             .select("doc_id", F.col("label").cast("int").alias("label")))
    n = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    prior = (n.get(1, 0) + 9) / (sum(n.values()) + 10)
    order = F.xxhash64("doc_id", F.lit(1))
    chosen = known.where("label = 0").orderBy(order, "doc_id").limit(per_class).union(
        known.where("label = 1").orderBy(order, "doc_id").limit(per_class))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most 2 * per_class rows
             .groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    table = texts.mapInArrow(_bags, "doc_id long, label int, ids binary, shares binary").toArrow().sort_by("doc_id")
    bags = [(np.frombuffer(i.as_py(), np.int32), np.frombuffer(s.as_py(), np.float32))
            for i, s in zip(table["ids"], table["shares"])]
    return train(bags, table["label"].to_numpy(), prior)


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """``docs`` with a column for the probability of good text; null and empty texts get the prior's.

    The name of the new column must not be taken.
    """
    names = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size: one number per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = sent.value
        for batch in batches:
            found = pa.array([use.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*names, column])

    return docs.mapInArrow(run, docs.withColumn(column, F.lit(0.0)).schema)


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score and predicted (1 from 0.7 on)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))


def keep_good_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores ``KEEP_AT`` or more; their columns stay as they are."""
    column = "score"
    while column in docs.columns:
        column += "_"
    return score(docs, fit(docs, labels), column).where(F.col(column) >= KEEP_AT).drop(column)
