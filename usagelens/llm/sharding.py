"""A uniform random shuffle of all rows into shards of exact size, with DataFrame operations only.

How many rows each block of the input sends to each shard follows a multivariate
hypergeometric law: it is what a uniform shuffle of all rows would have done.  Drawing these
counts first makes the shard sizes exact, and leaves only local permutations: one within each
block, which decides where its rows go, and one within each shard after the exchange.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import documents

BLOCK_ROWS = 50_000
#: NumPy's hypergeometric sampler takes fewer rows than this.
_NUMPY_ROWS = 1_000_000_000


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Rows of each shard: as equal as can be, the first ones taking what is left over."""
    return [rows // shards + (i < rows % shards) for i in range(shards)]


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Draw how many rows each block sends to each shard.

    Rows of the matrix sum to ``block_rows``, columns to the shard sizes.
    """
    draw = np.random.default_rng(seed)
    left = np.array(shard_sizes(sum(block_rows), shards), dtype=np.int64)
    out = []
    for n in block_rows:
        sent, rest = [], n
        for shard in range(shards):
            others = int(left[shard + 1 :].sum())
            here = hypergeometric(draw, int(left[shard]), others, rest)
            sent.append(here)
            rest -= here
        left -= sent
        out.append(sent)
    return out


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int, most: int = _NUMPY_ROWS) -> int:
    """Draw how many of ``taken`` rows out of ``good + bad`` are good ones.

    NumPy draws for fewer than ``most`` rows.  Beyond, binomial draws are accepted as often as the
    law without replacement asks for: the ratio of both laws is greatest at a known count, and
    from there it is a product with a factor for each count in between.
    """
    total = good + bad
    if total < most:
        return int(draw.hypergeometric(good, bad, taken)) if total else 0
    if 2 * taken > total:
        return good - hypergeometric(draw, good, bad, total - taken, most)
    likeliest = min((taken - 1) * good // total + 1, taken) if taken else 0
    while True:
        here = int(draw.binomial(taken, good / total))
        if here > good or taken - here > bad:
            continue
        between = np.arange(min(here, likeliest), max(here, likeliest), dtype=np.float64)
        factors = np.log1p(-between / max(good, 1)) - np.log1p(-(taken - between - 1) / max(bad, 1))
        if draw.random() <= np.exp(-abs(factors.sum())):
            return here


def uniform_shards(rows: DataFrame, key: Column, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard) to every row.

    ``key`` should tell rows apart; it decides the order together with ``seed``, so the result
    does not depend on how the input is partitioned.  Rows with equal keys (or NULL ones) are
    spread by nothing else and share a block.  Shard sizes differ by one row at most.  An
    empty input gives an empty result.  Existing columns named shard or slot are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    total = rows.count()
    blocks = max(1, -(-total // block_rows))
    placed = rows.withColumn("_block", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(blocks))).withColumn(
        "_order", F.xxhash64(F.lit(seed + 1), key)
    )
    counts = {r["_block"]: r["count"] for r in placed.groupBy("_block").count().collect()}
    names = sorted(counts)
    matrix = communication_matrix([counts[b] for b in names], shards, seed)
    plan = spark.createDataFrame(
        [(b, [int(x) for x in np.cumsum(sent)]) for b, sent in zip(names, matrix, strict=True)],
        "_block long, _until array<long>",
    )
    # The plan has a row for each block_rows rows of the input; Spark broadcasts it only while it is small.
    local = Window.partitionBy("_block").orderBy("_order", key)
    sent = placed.withColumn("_rank", F.row_number().over(local)).join(plan, "_block")
    sent = sent.withColumn("shard", F.size(F.filter("_until", lambda until: until < F.col("_rank"))))
    # The second permutation: ranges of a random number split a shard, so that no task holds it whole.
    again = F.xxhash64(F.lit(seed + 2), key)
    sent = sent.drop("_until", "_rank", "_order", "_block").withColumn("_again", again)
    sent = sent.withColumn("_range", F.pmod(F.shiftright("_again", 20), F.lit(blocks)).cast("int"))
    ranges = sent.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("shard", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_range").orderBy("_again", key)
    return (
        sent.withColumn("_place", F.row_number().over(within))
        .join(ranges, ["shard", "_range"])
        .withColumn("slot", F.col("_before") + F.col("_place") - 1)
        .drop("_range", "_again", "_place", "_before")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 length plus one (1 for NULL), ``text_crc32`` the checksum of
    its bytes (0 for NULL).  Only these digests are exchanged, never the texts.
    """
    docs = documents(spark, tables_dir)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    # Rows that share an id are told apart by their digests, so that a task run again orders them as before.
    return uniform_shards(rows, F.struct("doc_id", "size", "text_crc32"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
