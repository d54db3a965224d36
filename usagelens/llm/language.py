"""The language of texts, told in two steps: first the family, then the language within it.

Families differ a lot, close relatives little, so each step has classifiers of its own: a
linear support vector machine for each pair of families, and for each pair of languages of one
family.  They read hashed three-byte sequences of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from usagelens.llm.bytetext import _LOWER, Slice, slices
from usagelens.llm.storage import documents, stored

BUCKETS = 1024
ROWS_PER_LANGUAGE = 2000
HASHES = 1 << 32
REGULARISATION = 0.1
NEWTON_STEPS = 30
UNDETERMINED = "und"

# Language codes by family; a language not named here is a family of its own.
FAMILIES = {
    "germanic": ["de", "en", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "pl", "cs", "uk", "bg", "sk", "sr", "hr", "sl"],
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}


def _sequences(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the three bytes at each place, and how many each text has; BUCKETS where a text ends."""
    low = _LOWER[part.data].astype(np.uint32)
    buckets = np.full(len(low), BUCKETS, np.int32)
    if len(low) > 2:
        code = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
        buckets[:-2] = (code * np.uint32(2654435761)) >> np.uint32(22)
    ends = part.offsets[1:][part.sizes > 0]
    buckets[ends - 1] = BUCKETS
    buckets[np.maximum(ends - 2, 0)] = BUCKETS
    return buckets, np.maximum(part.sizes - 2, 0)


@F.arrow_udf(ArrayType(FloatType()))
def _shares(texts: pa.Array) -> pa.Array:
    """For each text, the share of its three-byte sequences in each bucket."""
    rows = []
    for part in slices(texts):
        buckets, count = _sequences(part)
        owner = np.repeat(np.arange(len(count)), part.sizes)
        table = np.bincount(owner * (BUCKETS + 1) + buckets, minlength=len(count) * (BUCKETS + 1))
        rows.append(table.reshape(len(count), -1)[:, :BUCKETS] / np.maximum(count, 1)[:, None])
    flat = np.concatenate(rows) if rows else np.empty((0, BUCKETS))
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * BUCKETS
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel().astype(np.float32)))


def separate(features: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear support vector machine between rows of label 1 and -1.

    The loss is the squared hinge, so each Newton step is a least-squares fit of the rows within
    the margin; the fit is found once these rows stay the same.
    """
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    ridge = np.full(x.shape[1], REGULARISATION * len(x))
    ridge[-1] = 1e-6
    weights, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(NEWTON_STEPS):
        near = x[inside]
        weights = np.linalg.solve(near.T @ near + np.diag(ridge), near.T @ label[inside])
        now = label * (x @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    scaled = weights[:-1] / spread
    return scaled, float(weights[-1] - mean @ scaled)


def _machine(rows: pa.Table) -> pa.Table:
    """The machine of one pair, from its sample of (one, other, label, features)."""
    features = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, BUCKETS)
    weights, bias = separate(features.astype(np.float64), rows["label"].to_numpy())
    return pa.table({"one": rows["one"][:1], "other": rows["other"][:1], "weights": [weights], "bias": [bias]})


@dataclass
class LanguageModel:
    """Support vector machines by level: pairs of families, then pairs of languages of each family."""

    languages: dict[str, list[str]]
    machines: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def _choose(self, names: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The name with the most votes of its pairs (ties: the larger margins), and how sure its closest pair is."""
        votes, least = np.zeros((len(names), n)), np.full((len(names), n), np.inf)
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            m = margins[a, b]
            for k, side in ((i, -m), (j, m)):
                votes[k] += (side > 0) + 0.01 * np.tanh(side)
                least[k] = np.minimum(least[k], side)
        best = votes.argmax(axis=0)
        return best, 1 / (1 + np.exp(-2 * np.clip(least[best, np.arange(n)], -20, 20)))

    def predict(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and a confidence from 0 to 1."""
        buckets, count = _sequences(part)
        n = len(count)
        margins = {}
        for pair, (weights, bias) in self.machines.items():
            sums = np.concatenate([[0.0], np.cumsum(np.append(weights, 0.0)[buckets])])
            margins[pair] = (sums[part.offsets[1:]] - sums[part.offsets[:-1]]) / np.maximum(count, 1) + bias
        families = list(self.languages)
        family, sure = self._choose(families, margins, n)
        out, score = np.empty(n, object), np.empty(n)
        for i, name in enumerate(families):
            language, within = self._choose(self.languages[name], margins, n)
            here = family == i
            out[here] = np.array(self.languages[name], object)[language[here]]
            score[here] = (sure * within)[here]
        return out, score


def fit_language(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn the values of ``lang`` from texts.

    Each language is learned from at most ``rows_per_language`` documents, chosen by a hash of
    their id; this bounds the training, not what is predicted.  Rows with a NULL text or lang
    teach nothing.  Without any other row there is no model.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    # About twice as many as wanted are taken by their hash first, so a common language is not ranked whole in one task.
    labelled = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)).alias("_hash"))
    share = F.lit(2 * rows_per_language * HASHES) / F.count(F.lit(1))
    shares = labelled.groupBy("lang").agg(share.alias("_below"))  # a row for each language
    likely = labelled.join(F.broadcast(shares), "lang").where("_hash < _below")
    by_hash = Window.partitionBy("lang").orderBy("_hash", "doc_id")
    chosen = likely.withColumn("_n", F.row_number().over(by_hash))
    chosen = stored(chosen.where(F.col("_n") <= rows_per_language).select("doc_id", "lang"), "language-sample")
    codes = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    if not codes:
        return None
    languages: dict[str, list[str]] = {}
    for code in codes:
        languages.setdefault(_FAMILY.get(code, f"other-{code}"), []).append(code)
    model = LanguageModel(languages)
    sides = []  # which languages stand on which side of each pair
    for level in (languages, *({code: [code] for code in family} for family in languages.values())):
        for one, other in combinations(level, 2):
            sides += [(code, one, other, -1.0) for code in level[one]] + [(code, one, other, 1.0) for code in level[other]]
    if sides:
        pairs = docs.sparkSession.createDataFrame(sides, "lang string, one string, other string, label double")
        training = usable.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", _shares("text").alias("features"))
        samples = training.join(F.broadcast(pairs), "lang").drop("lang").groupBy("one", "other")
        for row in samples.applyInArrow(_machine, "one string, other string, weights array<double>, bias double").collect():
            model.machines[row["one"], row["other"]] = (np.array(row["weights"]), row["bias"])
    return model


def language_of(model: LanguageModel | None, text: Column | str) -> Column:
    """A struct (language, score) for each text; ``und`` and 0 if it is NULL or has no letter."""
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("language string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        parts = [model.predict(part) for part in slices(texts)]
        names = [name for names, _ in parts for name in names]
        scores = np.concatenate([s for _, s in parts]) if parts else np.empty(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["language", "score"])

    return F.when(text.rlike(r"\p{L}"), predicted(text)).otherwise(unknown)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of the ids is held out of the training."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), language_of(model, "text").alias("_told"))
    return told.select("doc_id", "held_out", F.col("_told.language").alias("lang_pred"), F.col("_told.score").alias("score"))
