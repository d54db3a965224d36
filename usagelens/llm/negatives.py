"""Hard negatives: rows of another label that are nearly as close to an anchor as one of its own.

Vectors lie in columns, one for each dimension.  An anchor reads its weightiest dimensions first.
What the others can still add is known from the least and the largest value of each, so every row
has a range for its final score.  Rows whose range leaves the wanted scores are dropped, and the
columns are read on for the few that stay.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.meetings import matrix, meet, usable_vectors
from usagelens.llm.storage import stored

POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95
_DIMENSIONS_AT_A_TIME = 8


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def vertical_scan(
    anchor: np.ndarray, columns: np.ndarray, alive: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Which of the rows ``alive`` stay when ``wanted`` judges them by the least and the largest score they can have."""
    if not len(alive):
        return alive
    order = np.argsort(-np.abs(anchor), kind="stable")
    edge = np.sort(anchor[order, None] * np.column_stack([columns.min(axis=1), columns.max(axis=1)])[order], axis=1)
    # What the dimensions from each one on can add: at least, and at most.
    rest = np.vstack([np.cumsum(edge[::-1], axis=0)[::-1], [0, 0]])
    slack = 1e-12 * np.abs(edge).max(axis=1).sum()
    score = np.zeros(len(alive))
    for first in range(0, len(order), _DIMENSIONS_AT_A_TIME):
        part = order[first : first + _DIMENSIONS_AT_A_TIME]
        for d in part:
            score += anchor[d] * columns[d][alive]
        low, high = rest[first + len(part)]
        stays = wanted(score + (low - slack), score + (high + slack))
        alive, score = alive[stays], score[stays]
    return alive


def hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels whose score is near the positive's.

    Both inputs have id (long), vector (array of numbers) and label.  A row's score is its inner
    product with the anchor.  An anchor's positives are its best other rows of the same label.
    Negatives score at least ``least_percent`` and at most ``most_percent`` of the positive, so a
    positive of a score below zero has none.  Ties go to the smaller id.  The result is exact for
    whole numbers up to 2**53: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.  Rows with a NULL id or label, or with a vector that is NULL, empty or holds NULL
    or non-finite components, take no part; of rows that share an id one does.
    """
    anchors, rows = (
        stored(usable_vectors(x.select("id", "vector", "label").where(F.col("label").isNotNull())), "labelled-vectors")
        for x in (anchors, rows)
    )

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, vectors = right["id"].to_numpy(), matrix(right["vector"])
        upright, labels = np.ascontiguousarray(vectors.T), right["label"].to_numpy()
        found = []
        for own, label, anchor in zip(left["id"].to_numpy(), left["label"].to_numpy(), matrix(left["vector"]), strict=True):
            same = np.flatnonzero((labels == label) & (ids != own))
            alive = vertical_scan(anchor, upright, same, lambda low, high: high >= _kth_largest(low, positives))
            score = (vectors[alive] * anchor).sum(axis=1)
            best = np.lexsort((ids[alive], -score))[:positives]
            found.append((np.full(len(best), own), ids[alive[best]], score[best]))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["anchor_id", "positive_id", "score"])

    near = meet(anchors, rows, nearest, {"anchor_id": "long", "positive_id": "long", "score": "double"})
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= positives)
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", "positive_id")).alias("positives"))
    wanted = stored(anchors.join(lists, "id").select("id", "vector", "label", "positives.score", "positives.positive_id"), "positives")

    def mined(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, vectors = right["id"].to_numpy(), matrix(right["vector"])
        upright, labels = np.ascontiguousarray(vectors.T), right["label"].to_numpy()
        found = [[np.empty(0, np.int64)] * 3 + [np.empty(0)] * 2]
        for row, anchor in zip(left.drop_columns("vector").to_pylist(), matrix(left["vector"]), strict=True):
            windows = [(least_percent * s, most_percent * s) for s in row["score"]]

            def useful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                """Rows that may be among the best inside any of the windows."""
                stays = np.zeros(len(low), bool)
                for least, most in set(windows):
                    surely = (100 * low >= least) & (100 * high <= most)
                    floor = _kth_largest(low[surely], negatives)
                    stays |= (100 * high >= least) & (100 * low <= most) & (high >= floor)
                return stays

            alive = vertical_scan(anchor, upright, np.flatnonzero(labels != row["label"]), useful)
            score = (vectors[alive] * anchor).sum(axis=1)
            order = np.lexsort((ids[alive], -score))
            alive, score = alive[order], score[order]
            for (least, most), positive, other in zip(windows, row["score"], row["positive_id"], strict=True):
                at = np.flatnonzero((100 * score >= least) & (100 * score <= most))[:negatives]
                same = np.full(len(at), 1)
                found.append([same * row["id"], same * other, ids[alive[at]], same * float(positive), score[at]])
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names)

    columns = {"anchor_id": "long", "positive_id": "long", "negative_id": "long", "positive_score": "double", "negative_score": "double"}
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = meet(wanted, rows, mined, columns).withColumn("rank", F.row_number().over(best))
    scores = ["positive_score", "negative_score"]
    return found.where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", *scores)
