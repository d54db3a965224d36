"""Tables of vectors of which every part of one meets every part of the other."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEFT_ROWS = 4096
RIGHT_ROWS = 16384


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows (id, vector, ...) that can be compared, with the vector as doubles.

    Left out are NULL ids and vectors that are NULL or empty or hold a NULL or non-finite component.  Of
    rows that share an id only the least by vector and further columns stays.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    more = [c for c in rows.columns if c not in ("id", "vector")]
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"), *more)
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    return rows.groupBy("id").agg(F.min(F.struct("vector", *more)).alias("_r")).select("id", "_r.*")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of number lists, all of one length, as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def meet(left: DataFrame, right: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], columns: dict[str, str]) -> DataFrame:
    """The results of ``work`` for each part of ``left`` with each part of ``right``, both having id and vector.

    ``columns`` names what ``work`` returns and whether it is ``long`` or ``double``.  Parts hold
    about LEFT_ROWS and RIGHT_ROWS rows, chosen by a hash of the id, so that neither a task nor a
    group grows with the tables.  Only vectors of equal length meet.
    """
    parts = [max(1, -(-side.count() // rows)) for side, rows in ((left, LEFT_ROWS), (right, RIGHT_ROWS))]
    keys = ["_row", "_column", F.size("vector").alias("_width")]

    def dealt(side: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int")
        return side.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))

    def both(a: pa.Table, b: pa.Table) -> pa.Table:
        if len(a) and len(b):
            return work(a, b)
        return pa.schema([(c, pa.int64() if kind == "long" else pa.float64()) for c, kind in columns.items()]).empty_table()

    a = dealt(left, "_row", parts[0], "_column", parts[1]).groupBy(*keys)
    b = dealt(right, "_column", parts[1], "_row", parts[0]).groupBy(*keys)
    return a.cogroup(b).applyInArrow(both, ", ".join(f"{c} {kind}" for c, kind in columns.items()))
