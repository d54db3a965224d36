"""Near-duplicate cohort SQL: statements that differ by small edits.

Statements are compared by the Jaccard similarity of their 5-word shingle sets.  Nearly all
statements share the phrases of a few templates, so pairs are sought by rare shingles: with the
rarest ones first, two sets can only reach the threshold if they share one of their first few.
Every such pair is then verified on the two whole sets, so that exactly the pairs that reach the
threshold are reported (up to 64-bit hash collisions).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import trim_space
from usagelens.plans import views
from usagelens.session import stored

# The shingles whose frequency decides their place in the order; among all others any order serves.
FREQUENT_SHINGLES = 100_000
# Whole numbers that a rounding error has lifted a little are not rounded up.
_ROUNDING = 1e-9


def shingle_hashes(statements: DataFrame, text: str = "SqlStatement", width: int = 5) -> DataFrame:
    """(id, x) rows, repeats included: statement id (SHA-256 of its text) and a 64-bit shingle hash.

    The word array is zipped with its shifted copies and exploded, so joining and hashing
    each shingle are plain projections rather than per-element lambda calls.
    """
    t = trim_space(F.col(text))
    words = F.when(t != "", F.split(t, r"(?U)\s+"))
    rows = statements.select(F.sha2(text, 256).alias("id"), words.alias("_w"))
    n = F.size("_w")
    runs = F.greatest(n - (width - 1), F.lit(1))
    shifted = [F.slice("_w", i + 1, runs).alias(f"w{i}") for i in range(width)]
    zipped = rows.where(F.col("_w").isNotNull()).select("id", F.explode(F.arrays_zip(*shifted)).alias("_z"))
    parts = [F.col(f"_z.w{i}") for i in range(width)]
    return zipped.select("id", F.xxhash64(F.concat_ws(" ", *parts)).alias("x"))


def _least(share: float, size):
    """The least whole number that is ``share`` of ``size``."""
    return F.ceil(F.lit(share) * size - _ROUNDING)


def rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """The first shingles (x, statement, size, place) of each set (statement, shingles), the rarest ones first.

    Two sets whose similarity reaches ``threshold`` share at least one of them.
    """
    counts = sets.select(F.explode("shingles").alias("x")).groupBy("x").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where("n > 1").orderBy(F.desc("n"), "x").limit(FREQUENT_SHINGLES).toArrow().sort_by("x")
    known = sets.sparkSession.sparkContext.broadcast((frequent["x"].to_numpy(), frequent["n"].to_numpy()))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = known.value
        for batch in batches:
            x, size = batch.column(1).flatten().to_numpy(), batch.column(1).value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(size)), size)
            n = np.zeros(len(x), np.int64)
            if len(shingles):
                at = np.minimum(np.searchsorted(shingles, x), len(shingles) - 1)
                n = np.where(shingles[at] == x, counts[at], 0)
            x = x[np.lexsort((x, n, owner))]
            place = np.arange(len(x)) - np.repeat(np.cumsum(size) - size, size)
            keep = place <= (size - np.ceil(threshold * size - _ROUNDING))[owner]
            owner = owner[keep]
            columns = [pa.array(x[keep]), batch.column(0).take(pa.array(owner)), pa.array(size[owner]), pa.array(place[keep].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["x", "statement", "size", "place"])

    return sets.select("statement", "shingles").mapInArrow(first, "x long, statement long, size int, place int")


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b, similarity) of sets (statement, shingles) whose Jaccard similarity reaches ``threshold``, once each."""
    rare = stored(rare_shingles(sets, threshold), "rare-shingles")
    # Where two sets first meet, all that they share is still to come, and this is more than the threshold's share of
    # the smaller one.  So the smaller one has few shingles to look for, and seldom a template's.
    share = threshold / (1 + threshold)
    left = F.col("size") - F.col("place")
    x, y = rare.where(left >= _least(2 * share, F.col("size"))).alias("x"), rare.alias("y")
    candidates = x.join(
        y,
        (F.col("x.x") == F.col("y.x"))
        & (F.struct("x.size", "x.statement") < F.struct("y.size", "y.statement"))
        & (F.col("x.size") >= _least(threshold, F.col("y.size")))
        & (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) >= _least(share, F.col("x.size") + F.col("y.size"))),
    ).select(F.col("x.statement").alias("a"), F.col("y.statement").alias("b"))
    both = candidates.distinct().join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    scored = both.select("a", "b", (shared / (F.size("_a") + F.size("_b") - shared)).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold)


def near_duplicate_sql_statements(log: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of distinct cohort SQL statements with shingle Jaccard similarity >= threshold.

    Statements are deduplicated by text first and identified by the SHA-256 of their text.
    """
    statements = views.count_query(log).where(F.col("SqlStatement").isNotNull()).select("SqlStatement").distinct()
    sets = shingle_hashes(statements).groupBy("id").agg(F.sort_array(F.collect_set("x")).alias("shingles"))
    # Numbers stand in for the long ids until the pairs are known.
    sets = stored(sets.withColumn("statement", F.monotonically_increasing_id()), "statement-shingles")
    pairs = similar_sets(sets.select("statement", "shingles"), threshold)
    ids = sets.select("statement", "id")
    named = pairs.join(ids.toDF("a", "_a"), "a").join(ids.toDF("b", "_b"), "b")
    return named.select(F.least("_a", "_b").alias("statement_a"), F.greatest("_a", "_b").alias("statement_b"), "similarity")
