"""What the usage table holds: event types, payload shapes, field coverage and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions import json_fragment, json_scalar, parse_payload
from usagelens.operators.correlate import events_of
from usagelens.schema import LIFTED_KEYS


def template_catalog(log: DataFrame) -> DataFrame:
    """Per template (NULL its own row): rows, time span, distinct requests and users."""
    return log.groupBy("MessageTemplate").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("Timestamp").alias("first_seen"),
        F.max("Timestamp").alias("last_seen"),
        F.count_distinct("RequestId").alias("requests"),
        F.count_distinct("User").alias("users"),
    )


def payload_key_profile(log: DataFrame) -> DataFrame:
    """Per template and top-level payload key: rows having the key and their share.

    Shares are over the template's rows whose payload is a JSON object.  The totals per
    template are a tiny table joined back after the key counts.
    """
    rows = log.where(F.col("MessageTemplate").isNotNull()).select(
        "MessageTemplate", F.json_object_keys("Properties").alias("_keys")
    ).where(F.col("_keys").isNotNull())
    totals = rows.groupBy("MessageTemplate").agg(F.count(F.lit(1)).alias("_total"))
    keys = rows.select("MessageTemplate", F.explode(F.array_distinct("_keys")).alias("key_name"))
    counts = keys.groupBy("MessageTemplate", "key_name").agg(F.count(F.lit(1)).alias("rows_with_key"))
    return counts.join(totals, "MessageTemplate").select(
        "MessageTemplate", "key_name", "rows_with_key", (F.col("rows_with_key") / F.col("_total")).alias("share")
    )


def context_field_completeness(log: DataFrame) -> DataFrame:
    """Per template: rows and the share of rows with each lifted context column filled."""
    shares = [F.avg(F.col(c).isNotNull().cast("double")).alias(f"{c}_filled") for c in LIFTED_KEYS]
    return log.groupBy("MessageTemplate").agg(F.count(F.lit(1)).alias("rows"), *shares)


def level_counts_daily(log: DataFrame) -> DataFrame:
    """Rows per UTC day and Level (NULL its own group)."""
    rows = log.where(F.col("Timestamp").isNotNull())
    return rows.groupBy(F.to_date("Timestamp").alias("day"), "Level").agg(F.count(F.lit(1)).alias("rows"))


def hourly_template_counts(log: DataFrame) -> DataFrame:
    """Rows per one-hour UTC window and template (NULL its own group)."""
    rows = log.where(F.col("Timestamp").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "Timestamp").alias("window_start"), "MessageTemplate").agg(
        F.count(F.lit(1)).alias("rows")
    )


def events_of_template(log: DataFrame, template: str) -> DataFrame:
    """All usage rows of one event type, unchanged (exact template match)."""
    return events_of(log, template)


def json_path_extract(log: DataFrame, template: str, path: str) -> DataFrame:
    """One payload field of one event type, as scalar text and as a JSON fragment."""
    rows = events_of(log, template).select("Id", parse_payload("Properties").alias("_v"))
    v = F.col("_v")
    return rows.select("Id", json_scalar(v, path).alias("value"), json_fragment(v, path).alias("fragment"))


def ad_hoc_sql(spark: SparkSession, log: DataFrame, sql: str) -> DataFrame:
    """Run analyst SQL over UsageLog and the eleven audit views, registered as temp views."""
    from usagelens.plans.views import register_views

    register_views(log)
    return spark.sql(sql)
