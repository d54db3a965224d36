"""Tables that the corpus operators read and keep."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.session import small_batches, stored

__all__ = ["documents", "most_frequent", "stored"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table below ``tables_dir``."""
    return small_batches(spark).read.parquet(f"{tables_dir}/documents.parquet")


def most_frequent(counts: DataFrame, limit: int, value: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """The keys of ``counts`` (key, n) with the largest n, at most ``limit``, sorted by key, and their ``value``.

    All keys down to some n are taken, so the choice does not depend on ties.  Only chosen rows
    and the histogram of n reach the driver.
    """
    taken, least = 0, None
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        if taken + row["count"] > limit:
            break
        taken, least = taken + row["count"], row["n"]
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    chosen = counts.where(F.col("n") >= least).select("key", F.col(value).alias("value")).toArrow()
    key, values = chosen["key"].to_numpy().view(np.uint64), chosen["value"].to_numpy()
    order = np.argsort(key)
    return key[order], values[order]
