"""The life of saved cohort queries: their current version and their deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from usagelens.plans import views

SAVED_QUERY_COLUMNS = (
    "QueryId", "Version", "Name", "Category", "UniversalId", "saves", "first_saved", "last_saved",
)


def saved_query_latest_version(log: DataFrame) -> DataFrame:
    """Per saved query: the latest successful version's name, category and URN, and save stats.

    The current row has the greatest Version (NULL lowest), then the latest Timestamp, then
    the least Name; it is picked with ``min_by`` on that ordering, so each query is reduced
    by an aggregation that combines partially on the map side.
    """
    rows = views.query_save(log).where(F.col("Success") & F.col("QueryId").isNotNull())
    order = F.struct(
        F.col("Version").isNull().alias("v_missing"),
        (-F.col("Version")).alias("v"),
        F.col("Timestamp").isNull().alias("t_missing"),
        (-F.unix_micros("Timestamp")).alias("t"),
        F.col("Name").alias("n"),
    )
    current = F.struct("Version", "Name", "Category", "UniversalId")
    grouped = rows.groupBy("QueryId").agg(
        F.min_by(current, order).alias("_c"),
        F.count(F.lit(1)).alias("saves"),
        F.min("Timestamp").alias("first_saved"),
        F.max("Timestamp").alias("last_saved"),
    )
    return grouped.select(
        "QueryId",
        F.col("_c.Version").alias("Version"),
        F.col("_c.Name").alias("Name"),
        F.col("_c.Category").alias("Category"),
        F.col("_c.UniversalId").alias("UniversalId"),
        "saves",
        "first_saved",
        "last_saved",
    )


def upsert_saved_queries(spark: SparkSession, table_path: str, state: DataFrame) -> DataFrame:
    """Upsert ``state`` into the saved-query table at ``table_path``, keyed by QueryId.

    Rows of ``state`` replace stored rows with the same QueryId and other stored rows stay.
    ``state`` is a full recomputation for its keys, so a rerun on the same log changes
    nothing.  The merged table is checkpointed before it overwrites the folder it was read
    from.  Returns the table as stored.
    """
    try:
        stored = spark.read.parquet(table_path)
        merged = stored.join(state.select("QueryId"), "QueryId", "left_anti").unionByName(state)
    except AnalysisException:
        merged = state
    merged = merged.select(*SAVED_QUERY_COLUMNS).checkpoint()
    merged.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def saved_then_deleted_queries(log: DataFrame) -> DataFrame:
    """Deletions of queries that had been saved successfully, with who saved them first.

    Saves are reduced to one row per QueryId before the join, so a query saved many times
    does not multiply its deletions.
    """
    saves = views.query_save(log).where(F.col("Success") & F.col("QueryId").isNotNull())
    per_query = saves.groupBy("QueryId").agg(
        F.count(F.lit(1)).alias("saves"),
        F.max("Version").alias("last_version"),
        F.min_by("User", F.struct(F.col("Timestamp"), F.col("User"))).alias("first_saved_by"),
    )
    deletes = views.query_delete(log).where(F.col("QueryId").isNotNull()).select(
        F.lower("QueryId").alias("QueryId"),
        F.col("Timestamp").alias("deleted_at"),
        F.col("User").alias("deleted_by"),
        F.col("Force").alias("force"),
    )
    return deletes.join(per_query, "QueryId").select(
        "QueryId", "deleted_at", "deleted_by", "force", "saves", "last_version", "first_saved_by"
    )
