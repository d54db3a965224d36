"""Document quality learned from labels: a kernel ridge classifier on statistics of the text.

Random Fourier features stand for a Gaussian kernel over a few statistics of each document.
Every partition of the training rows sums its part of the normal equations, so that only
matrices of a fixed size meet.  The ridge scores are calibrated to probabilities by isotonic
regression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from usagelens.llm.bytetext import Hashes, Slice, slices, words
from usagelens.llm.storage import documents

FOURIER_FEATURES = 384
TRAINING_ROWS = 100_000
PASS_SCORE = 0.3

# Byte classes: 0 lower-case letters, 1 upper-case letters, 2 digits, 3 space, 4 line ends, 5 plain punctuation,
# 6 shouting marks, 7 other symbols, 8 bytes of characters beyond ASCII.
_CLASS = np.full(256, 7)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[[0x20, 0x09]] = 3
_CLASS[[0x0A, 0x0D]] = 4
_CLASS[[ord(c) for c in ".,;:'\"()-"]] = 5
_CLASS[[ord("!"), ord("?")]] = 6
_CLASS[128:] = 8
_CLASSES = 9


def text_statistics(part: Slice) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros."""
    n, sizes = len(part.sizes), part.sizes
    owner = np.repeat(np.arange(n), sizes)
    classes = np.bincount(owner * _CLASSES + _CLASS[part.data], minlength=n * _CLASSES).reshape(n, _CLASSES)
    shares = classes / np.maximum(sizes, 1)[:, None]
    starts, ends, first = words(part)
    count = np.diff(first)
    lengths = (ends - starts).astype(float)
    of = np.repeat(np.arange(n), count)
    total = np.maximum(count, 1)
    mean = np.bincount(of, lengths, n) / total
    spread = np.sqrt(np.maximum(np.bincount(of, lengths**2, n) / total - mean**2, 0))
    hashes = Hashes(part.data, fold_case=True).of(starts, ends)
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    # Distinct words of each text: sort by text and hash; the text takes the upper bits.
    ordered = np.sort((of.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    distinct = np.bincount((ordered[new] >> np.uint64(48)).astype(np.int64), minlength=n)
    # A text of w words is expected to use about w**0.9 different ones; repetition shows as a lower ratio.
    return np.column_stack(
        [
            np.log1p(sizes),
            np.sqrt(shares),
            np.log1p(mean),
            np.log1p(spread),
            np.bincount(of, again, n) / total,
            distinct / total,
            distinct / total**0.9,
            np.log1p(sizes / (classes[:, 4] + 1)),
        ]
    )


@F.arrow_udf(ArrayType(DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    rows = [text_statistics(part) for part in slices(texts)]
    flat = np.concatenate(rows) if rows else np.empty((0, 1))
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel()))


@dataclass
class QualityModel:
    """A fitted classifier; a few hundred kilobytes, whatever the training data."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        standard = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(waves))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        return np.interp(self.fourier(statistics) @ self.weights, self.raw, self.probability)


def _ridge(model: QualityModel, training: DataFrame, penalty: float) -> np.ndarray:
    """Solve the normal equations that the partitions of ``training`` sum up."""

    def summed(batches):
        size = len(model.phases) + 1
        gram, moment = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            x = model.fourier(np.stack(batch["statistics"].to_numpy()))
            gram += x.T @ x
            moment += x.T @ batch["label"].to_numpy(float)
        yield pd.DataFrame({"gram": [gram.tobytes()], "moment": [moment.tobytes()]})

    size = len(model.phases) + 1
    gram, moment = np.zeros((size, size)), np.zeros(size)
    for row in training.mapInPandas(summed, "gram binary, moment binary").toLocalIterator():
        gram += np.frombuffer(row["gram"]).reshape(size, size)
        moment += np.frombuffer(row["moment"])
    return np.linalg.solve(gram + penalty * np.eye(size), moment)


def fit_quality(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, penalty: float = 0.1, seed: int = 0
) -> QualityModel | None:
    """Learn ``labels.quality`` (0 or 1) from the texts of ``docs``, joined on doc_id.

    At most ``training_rows`` labelled documents are used, chosen by a hash of their id; this
    bounds the training, not what is scored.  Without labelled documents there is no model.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(training_rows)
    training = docs.select("doc_id", _statistics("text").alias("statistics")).join(chosen, "doc_id")
    training = training.select("statistics", "label").repartition(8).cache()
    try:
        width = training.select(F.max(F.size("statistics"))).first()[0]
        if not width:
            return None
        moments = training.select(
            *(F.avg(F.col("statistics")[i]) for i in range(width)), *(F.stddev_pop(F.col("statistics")[i]) for i in range(width))
        ).first()
        draw = np.random.default_rng(seed)
        model = QualityModel(
            np.array(moments[:width]),
            np.maximum(np.array(moments[width:]), 1e-3),
            draw.normal(size=(width, FOURIER_FEATURES)) / np.sqrt(width),
            draw.uniform(0, 2 * np.pi, FOURIER_FEATURES),
            np.zeros(FOURIER_FEATURES + 1),
            np.array([0.0]),
            np.array([0.5]),
        )
        model.weights = _ridge(model, training, penalty)

        @F.arrow_udf("double")
        def raw_score(statistics: pa.Array) -> pa.Array:
            rows = statistics.flatten().to_numpy().reshape(len(statistics), -1)
            return pa.array(model.fourier(rows) @ model.weights)

        scored = training.select(raw_score("statistics").alias("raw"), "label")
        curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
        model.raw, model.probability = curve.boundaries.toArray(), np.clip(curve.predictions.toArray(), 0, 1)
        return model
    finally:
        training.unpersist()


def quality_score(model: QualityModel | None, text: Column | str) -> Column:
    """The probability that a text is good; NULL counts as an empty text, and without a model all score 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(text_statistics(part)) for part in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels of a fifth of the ids are held out of the training."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    model = fit_quality(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))
