"""A quality classifier: logistic regression on hashed word n-grams.

Words and marks of a text, and pairs of neighbours, are hashed to a fixed number of
weights. They are trained by follow-the-regularised-leader updates, document by
document, side by side on parts of the labelled sample, and averaged. Scoring a
document is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minekit.llm.words import mix, slices, words_of
from minekit.runtime import read_table

WEIGHTS = 1 << 18
#: Labelled documents used for training at most, those with the lowest hash of their id.
TRAINING_DOCUMENTS = 12_000
#: Parts of the sample trained side by side, and passes over each.
PARTS = 4
PASSES = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.01
#: Stands for a pair of equal words, whatever the word.
_SAME = np.uint64(7)


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per row, the distinct feature numbers and their values, a vector of length 1 plus a constant."""
    words = words_of(column, marks="apart")
    pairs = np.where(words.hash[1:] == words.hash[:-1], _SAME, mix(words.hash[:-1] * np.uint64(3) + words.hash[1:]))
    single, double = ((x % np.uint64(WEIGHTS - 1)).astype(np.int32) + 1 for x in (words.hash, pairs))
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        ordered = np.sort(np.concatenate([single[low:high], double[low : max(low, high - 1)]]))
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else ordered
        counts = np.diff(np.append(first, len(ordered)))
        yield np.append(ordered[first], 0), np.append(np.sqrt(counts / max(1, len(ordered))), 1.0)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over the examples, in order."""
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)
    for _ in range(PASSES):
        for (at, x), label in zip(examples, labels, strict=True):
            w = _weights(z[at], n[at])
            g = (_sigmoid(w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return _weights(z, n)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def held_out(id_column: Column) -> Column:
    """True for the third of the ids that training never sees."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id", text: str = "text") -> np.ndarray:
    """Train on labelled documents that are not held out.

    Null ids and labels are left out, and of an id with several labels the mean counts,
    rounded up from one half. Without any labelled document all weights are 0.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).alias("label")).where(~held_out(F.col("id"))).groupBy("id").agg(F.avg("label").alias("label"))
    sample = known.where("label is not null").orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    rows = docs.select(docs[id_column].alias("id"), docs[text].cast("string").alias("text")).join(F.broadcast(sample), "id")
    parts = rows.select(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PARTS)).alias("part"), F.xxhash64("id", "text").alias("place"), "text", (F.col("label") >= 0.5).cast("int").alias("label"))
    trained = parts.groupBy("part").applyInArrow(lambda part: _train_part(part), "weights binary").collect()
    return np.mean([np.frombuffer(r.weights, dtype=np.float32) for r in trained], axis=0, dtype=np.float32) if trained else np.zeros(WEIGHTS, dtype=np.float32)


def _train_part(part: pa.Table) -> pa.Table:
    part = part.sort_by("place")
    examples = [x for some in slices(part.to_batches(), "text") for x in features(some["text"])]
    return pa.table({"weights": pa.array([train(examples, part["label"].to_pylist()).astype(np.float32).tobytes()], pa.binary())})


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of `docs`: (id_column, score double between 0 and 1).

    Null and blank texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [_sigmoid(shared.value[at] @ x) for at, x in features(part["text"])]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, pa.float64())], names=["id", "score"])

    rows = docs.select(docs[id_column].alias("id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(scored, rows.select("id").schema.add("score", "double")).withColumnRenamed("id", id_column)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and class of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
