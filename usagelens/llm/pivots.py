"""The largest inner products, found exactly with a table of distances to pivots.

The triangle inequality holds for distances, not for inner products.  So each vector gets one more
component that brings all of them to the same length, and queries get a zero there; then the
nearest vector is the one of the largest inner product.  Distances to a few pivots are computed
once for every row.  How far two rows are apart in any of them bounds their distance from below.
Candidates are evaluated in the order of their best bound, until no bound allows a better one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.meetings import matrix, meet, usable_vectors
from usagelens.llm.storage import stored

PIVOTS = 32
#: Pivots are chosen among this many rows, taken by a hash of their ids; results do not depend on the choice.
PIVOT_SAMPLE = 2048
_FIRST_CHUNK = 256


def choose_pivots(vectors: np.ndarray, length: float, pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that are far from each other, and their extra components."""
    extra = np.sqrt(np.maximum(length**2 - (vectors**2).sum(axis=1), 0))
    table = np.column_stack([vectors, extra])
    chosen = [0]
    apart = ((table - table[0]) ** 2).sum(axis=1)
    while len(chosen) < min(pivots, len(table)) and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((table - table[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen], extra[chosen]


def best_products(query: np.ndarray, own: int, bound: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Places and inner products of the k best candidates other than ``own``.

    ``bound`` is the most that each candidate can reach.  Equal products go to the smaller id.
    """
    open_ = np.flatnonzero(ids != own)
    open_ = open_[np.argsort(-bound[open_], kind="stable")]
    best, score = np.empty(0, np.int64), np.empty(0)
    done, chunk = 0, _FIRST_CHUNK
    while done < len(open_) and (len(best) < k or bound[open_[done]] >= score[-1]):
        new = open_[done : done + chunk]
        best, score = np.concatenate([best, new]), np.concatenate([score, (vectors[new] * query).sum(axis=1)])
        order = np.lexsort((ids[best], -score))[:k]
        best, score = best[order], score[order]
        done, chunk = done + chunk, 2 * chunk
    return best, score


def largest_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of largest inner product for each query: (query_id, rank, vec_id, score).

    Both inputs have ``id`` (long) and ``vector`` (array of numbers).  No candidate is missed.
    Ties go to the smaller id, and a query never finds its own id.  Products of whole numbers are
    exact up to 2**53.  NULL ids and vectors that are NULL, empty or hold NULL or non-finite components
    take no part; only vectors of equal length are compared.  Of rows that share an id one is
    used.  A query with fewer than k candidates gets them all.
    """
    queries, candidates = (stored(usable_vectors(x.select("id", "vector")), "product-vectors") for x in (queries, candidates))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    length = float(np.sqrt(candidates.agg(F.max(squares)).first()[0] or 0.0))
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).toArrow()
    widths = sample["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    pivots = {int(w): choose_pivots(matrix(sample["vector"].filter(pa.array(widths == w))), length, PIVOTS) for w in np.unique(widths)}

    def distances(query: bool):
        """The distances of each vector to the pivots of its width."""

        @F.arrow_udf("array<double>")
        def measured(vectors: pa.Array) -> pa.Array:
            widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            out: list = [[]] * len(vectors)
            for width in np.intersect1d(widths, list(pivots)):
                at = np.flatnonzero(widths == width)
                table = matrix(pa.chunked_array([vectors.take(pa.array(at))]))
                pivot, height = pivots[int(width)]
                own = (table**2).sum(axis=1)
                extra = np.zeros(len(table)) if query else np.sqrt(np.maximum(length**2 - own, 0))
                square = (own + extra**2)[:, None] + (pivot**2).sum(axis=1) + height**2 - 2 * (table @ pivot.T + extra[:, None] * height)
                for i, row in zip(at, np.sqrt(np.maximum(square, 0)), strict=True):
                    out[i] = row
            return pa.array(out, pa.list_(pa.float64()))

        return measured("vector")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, vectors = right["id"].to_numpy(), matrix(right["vector"])
        # One row for each pivot, so that a pivot is read for all candidates at once.
        table = np.ascontiguousarray(matrix(right["distances"]).T)
        found = []
        for own, query, far in zip(left["id"].to_numpy(), matrix(left["vector"]), matrix(left["distances"]), strict=True):
            total = (query**2).sum() + length**2
            gap = np.zeros(len(ids))
            for x, row in zip(far, table, strict=True):
                np.maximum(gap, np.abs(row - x), out=gap)
            # The largest product that a distance of at least ``gap`` leaves, and a little for rounding.
            bound = (total - gap**2) / 2 + 1e-7 * total
            best, score = best_products(query, own, bound, ids, vectors, k)
            found.append((np.full(len(best), own), ids[best], score))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    left, right = queries.withColumn("distances", distances(True)), candidates.withColumn("distances", distances(False))
    found = meet(left, stored(right, "pivot-distances"), search, {"query_id": "long", "vec_id": "long", "score": "double"})
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
