"""Exactly-once sinks for streaming aggregates.

``KeyedBatchSink`` stores every micro-batch's output in its own partition
(``batch_id=<n>``) with dynamic partition overwrite, so a batch replayed after a restart
replaces its own earlier output instead of adding to it.  The current table holds, for each
key, the rows of the latest batch that emitted the key: an upsert expressed as an
append-only log plus a ``max_by``-style selection, which needs no transactional table format.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class KeyedBatchSink:
    """A per-batch, keyed upsert log at ``path``; ``keys`` identify a result row group."""

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows (its output replaces any earlier copy of the batch)."""
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def current(self, schema_ddl: str) -> DataFrame:
        """For every key, the rows written by the latest batch that emitted that key."""
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema_ddl)
        # A window groups NULL keys together, which an equi-join would not.
        latest = F.max("batch_id").over(Window.partitionBy(*self.keys))
        kept = stored.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
        return kept.drop("batch_id", "_latest")

    def before(self, schema_ddl: str, batch_id: int) -> DataFrame:
        """All rows written by earlier batches."""
        try:
            stored = self.spark.read.schema(f"{schema_ddl}, batch_id bigint").parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema_ddl)
        return stored.where(F.col("batch_id") < batch_id).drop("batch_id")

    def totals(self, schema_ddl: str, count: str) -> DataFrame:
        """For every key, the sum of ``count`` over all batches, each batch having stored its own part."""
        try:
            stored = self.spark.read.parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema_ddl)
        return stored.groupBy(*self.keys).agg(F.sum(count).cast("long").alias(count))
