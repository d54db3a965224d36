"""The nearest vectors by cosine: a block matrix join on int8 codes, made exact by error bounds.

Queries and candidates are cut into blocks, and every query block meets every candidate block
in one tile.  A tile first multiplies int8 codes.  The quantisation error of each vector is
known, so each product comes with bounds, and only pairs that may still belong to the nearest
are computed again from the original numbers.  Heaps merge what the tiles found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
CELL_BLOCKS = 8

_BLOCK = "cell_row int, cell_column int, width int, ids binary, vectors binary, codes binary, steps binary, errors binary"


def _usable(vector: Column) -> Column:
    """Whether a vector takes part: only finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 codes: codes, the step of each row, and the length of each row's error."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / steps[:, None]).astype(np.int8)
    return codes, steps, np.linalg.norm(unit - codes * steps[:, None], axis=1)


def _blocks(rows: int, cells: int, axis: str):
    """Pack each partition's vectors into blocks of at most ``rows``, dealt over ``cells`` rows or columns of the grid."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}
        # Ids may all be multiples of some number, so blocks are dealt by their own numbers.
        numbers = count(TaskContext.get().partitionId())

        def block(width: int) -> pd.DataFrame:
            ids, vectors = zip(*waiting.pop(width), strict=True)
            table = np.array(vectors, dtype=np.float64)
            table /= np.abs(table).max(axis=1, keepdims=True)  # keeps squares in range; cosines do not change
            codes, steps, errors = quantised(table)
            cell = next(numbers) % cells
            return pd.DataFrame(
                {
                    "cell_row": [cell if axis == "row" else -1],
                    "cell_column": [cell if axis == "column" else -1],
                    "width": [width],
                    "ids": [np.array(ids, np.int64).tobytes()],
                    "vectors": [np.array(vectors, np.float64).tobytes()],
                    "codes": [codes.tobytes()],
                    "steps": [steps.tobytes()],
                    "errors": [errors.tobytes()],
                }
            )

        for batch in batches:
            for key, vector in zip(batch["id"], batch["vector"], strict=True):
                held = waiting.setdefault(len(vector), [])
                held.append((key, vector))
                if len(held) == rows:
                    yield block(len(vector))
        for width in list(waiting):
            yield block(width)

    return pack


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal vectors give equal results."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def tile_nearest(query: dict, candidate: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of one tile for each query: query ids, candidate ids and cosines."""
    # float32 holds the products of int8 codes exactly up to a thousand components.
    kind = np.float32 if query["codes"].shape[1] <= 1000 else np.float64
    product = (query["codes"].astype(kind) @ candidate["codes"].astype(kind).T).astype(np.float64)
    product *= query["steps"][:, None]
    product *= candidate["steps"]
    # |<x, y> - <x', y'>| <= |x - x'| |y| + |x'| |y - y'|, with |y| = 1 and |x'| <= 1 + |x - x'|.
    slack = query["errors"][:, None] + (1 + query["errors"][:, None]) * candidate["errors"] + 1e-9
    own = query["ids"][:, None] == candidate["ids"]
    lower = np.where(own, -np.inf, product - slack)
    if lower.shape[1] > k:
        floor = np.partition(lower, -k, axis=1)[:, -k]
    else:
        floor = np.full(len(lower), -np.inf)
    i, j = np.nonzero((product + slack >= floor[:, None]) & ~own)
    score = np.empty(len(i))
    for part in range(0, len(i), 65536):
        at = slice(part, part + 65536)
        score[at] = _cosines(query["vectors"][i[at]], candidate["vectors"][j[at]])
    order = np.lexsort((candidate["ids"][j], -score, i))
    i, j, score = i[order], j[order], score[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    keep = place < k
    return query["ids"][i[keep]], candidate["ids"][j[keep]], score[keep]


def _unpacked(row, side: str) -> dict:
    width = row["width"]
    read = lambda name, kind: np.frombuffer(row[f"{side}_{name}"], kind)
    return {
        "ids": read("ids", np.int64),
        "vectors": read("vectors", np.float64).reshape(-1, width),
        "codes": read("codes", np.int8).reshape(-1, width),
        "steps": read("steps", np.float64),
        "errors": read("errors", np.float64),
    }


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of largest cosine for each query: (query_id, rank, vec_id, score).

    Both inputs have ``id`` (long) and ``vector`` (array of numbers).  The result is exact:
    scores are in double precision, ties go to the smaller id, and a query never finds its own
    id.  Vectors that are NULL, zero or hold NULL or non-finite components take no part, nor do
    NULL ids; vectors of other lengths than the query's are no candidates for it.  A query
    with fewer than k candidates gets them all.  Rows that repeat both id and vector count once.
    """
    clean = lambda rows: (
        rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & _usable(F.col("vector")))
        # Adding zero turns -0.0 into 0.0, so that equal vectors group together.
        .withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    )
    queries = clean(queries).dropDuplicates(["id"])
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = clean(candidates).dropDuplicates(["id", "vector"]).withColumn("_copy", F.row_number().over(copies))
    candidates = candidates.where(F.col("_copy") <= k + 1).drop("_copy")
    sides = {}
    for side, rows, size in (("q", queries, QUERY_BLOCK), ("c", candidates, CANDIDATE_BLOCK)):
        blocks = max(1, -(-rows.count() // size))
        cells = -(-blocks // CELL_BLOCKS)
        dealt = rows.repartition(blocks, "id").sortWithinPartitions("id")
        packed = dealt.mapInPandas(_blocks(size, cells, "row" if side == "q" else "column"), _BLOCK)
        sides[side] = cells, packed
    # Every cell of the grid gets a few blocks of each side, so a block travels once for each cell and not for each tile.
    rows, columns = sides["q"][0], sides["c"][0]
    q = sides["q"][1].withColumn("cell_column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))
    c = sides["c"][1].withColumn("cell_row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    keys = ["cell_row", "cell_column", "width"]
    payload = ["ids", "vectors", "codes", "steps", "errors"]
    tiles = q.select(*keys, *(F.col(x).alias(f"q_{x}") for x in payload)).join(
        c.select(*keys, *(F.col(x).alias(f"c_{x}") for x in payload)), keys
    )

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                query, candidate, score = tile_nearest(_unpacked(row, "q"), _unpacked(row, "c"), k)
                yield pd.DataFrame({"query_id": query, "vec_id": candidate, "score": score})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [heapq.nsmallest(k, ((-f["score"], f["vec_id"]) for f in found)) for found in batch["found"]]
            out = [(q, r + 1, v, -s) for q, top in zip(batch["query_id"], best, strict=True) for r, (s, v) in enumerate(top)]
            yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])

    found = tiles.mapInPandas(multiply, "query_id long, vec_id long, score double")
    # A query has k finds from each candidate block; the heaps keep k of them.
    lists = found.groupBy("query_id").agg(F.collect_list(F.struct("score", "vec_id")).alias("found"))
    return lists.mapInPandas(merge, "query_id long, rank int, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    return nearest_vectors(rows.where(F.col("id") % 50 == 0), rows, 5)
