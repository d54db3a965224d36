"""Records loaded more than once: find them, remove them, and merge batches without them.

Two rows are copies when every column but Id is equal, NULL equal to NULL (grouping
semantics).  All three operators are aggregations that combine on the map side, so a
record copied a million times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.schema import USAGE_LOG_COLUMNS

CONTENT_COLUMNS = [c for c in USAGE_LOG_COLUMNS if c != "Id"]


def dedupe_usage_log(log: DataFrame) -> DataFrame:
    """One row per group of copies: the member with the least Id, all columns unchanged."""
    return log.groupBy(*CONTENT_COLUMNS).agg(F.min("Id").alias("Id")).select(*USAGE_LOG_COLUMNS)


def duplicate_records_report(log: DataFrame) -> DataFrame:
    """Groups of two or more copies: least Id, time, template, request and copy count."""
    groups = log.groupBy(*CONTENT_COLUMNS).agg(F.min("Id").alias("min_id"), F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select("min_id", "Timestamp", "MessageTemplate", "RequestId", "copies")


def _canonical_json(c: str):
    """JSON text in a canonical form (sorted keys, compact) for comparing parsed values."""
    return F.coalesce(F.to_json(F.try_parse_json(F.col(c))), F.col(c))


def record_identity() -> list:
    """The columns that identify a record across loads: time, level, template and payloads."""
    return [
        F.col("Timestamp").alias("_k_ts"),
        F.col("Level").alias("_k_level"),
        F.col("MessageTemplate").alias("_k_template"),
        _canonical_json("Renderings").alias("_k_renderings"),
        _canonical_json("Properties").alias("_k_properties"),
    ]


_KEYS = ["_k_ts", "_k_level", "_k_template", "_k_renderings", "_k_properties"]


def missing_copies(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` to insert so that each record appears max(existing, batch) times.

    Copies are counted per record on both sides (map-side combined) and the shortfall is
    re-expanded from one representative per record, with a new Id for each inserted copy.
    Merging the same batch twice inserts nothing the second time.
    """
    have = existing.select(*record_identity()).groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_have"))
    have = have.withColumnsRenamed({k: f"{k}_have" for k in _KEYS})
    want = batch.select("*", *record_identity()).groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("_want"), F.first(F.struct(*CONTENT_COLUMNS)).alias("_row")
    )
    # NULL equals NULL here: most records have no Renderings.
    same = [want[k].eqNullSafe(have[f"{k}_have"]) for k in _KEYS]
    short = want.join(have, same, "left").withColumn(
        "_missing", F.col("_want") - F.coalesce(F.col("_have"), F.lit(0))
    ).where(F.col("_missing") > 0)
    copies = short.select("_row", F.explode(F.sequence(F.lit(1), F.col("_missing"))).alias("_copy"))
    return copies.select(F.expr("uuid()").alias("Id"), "_row.*").select(*USAGE_LOG_COLUMNS)
