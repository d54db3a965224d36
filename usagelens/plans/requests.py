"""Reports on query requests: outcomes, slow requests, data volumes and log anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens import templates as T
from usagelens.functions import json_scalar, json_string, parse_payload, trim_space, user_key
from usagelens.operators.correlate import events_of
from usagelens.plans import views


def count_query_failure_rate_daily(log: DataFrame) -> DataFrame:
    """Per UTC day of QueryStartTime: count runs, failures, unfinished and the failure rate."""
    rows = views.count_query(log)
    daily = rows.groupBy(F.to_date("QueryStartTime").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(~F.col("Success"), 1)).alias("failures"),
        F.count(F.when(F.col("QueryEndTime").isNull(), 1)).alias("unfinished"),
    )
    return daily.withColumn("failure_rate", F.col("failures") / F.col("runs"))


def top_ranked(values: DataFrame, value: str, k: int) -> DataFrame:
    """Distinct values of ``value`` with rank = 1 + number of greater values, kept to rank <= k.

    Only the k greatest distinct values can hold a rank up to k, so those are taken with a
    distributed top-k and ranked in a table of at most k rows.  The result has a proven
    size bound and can be broadcast back.
    """
    counts = values.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.col(value).desc()).limit(k)
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    return ranked.where(F.col("rank") <= k).drop("_n")


def slowest_count_queries(log: DataFrame, k: int = 100) -> DataFrame:
    """The slowest cohort count requests by their greatest duration, ties sharing a rank."""
    rows = views.count_query(log).where(F.col("QueryExecutionTimeInSeconds").isNotNull())
    per_request = rows.groupBy("RequestId").agg(
        F.max("QueryExecutionTimeInSeconds").alias("QueryExecutionTimeInSeconds"),
        F.max_by("User", "QueryExecutionTimeInSeconds").alias("User"),
    )
    ranks = top_ranked(per_request, "QueryExecutionTimeInSeconds", k)
    return per_request.join(F.broadcast(ranks), "QueryExecutionTimeInSeconds").select(
        "RequestId", "User", "QueryExecutionTimeInSeconds", "rank"
    )


def dataset_usage_summary(log: DataFrame) -> DataFrame:
    """Per dataset: distinct requests and users, failures, patients and records returned."""
    rows = views.dataset_query(log)
    return rows.groupBy("UniversalId").agg(
        F.count_distinct("RequestId").alias("requests"),
        F.count_distinct(user_key("User")).alias("users"),
        F.count(F.when(~F.col("Success"), 1)).alias("failures"),
        F.coalesce(F.sum("PatientCount"), F.lit(0)).cast("bigint").alias("patients"),
        F.coalesce(F.sum("RecordCount"), F.lit(0)).cast("bigint").alias("records"),
    )


def records_exported_by_user(log: DataFrame) -> DataFrame:
    """Per user key: dataset records, demographic rows exported and export projects."""
    ds = views.dataset_query(log).select(
        user_key("User").alias("user"), F.col("RecordCount").alias("d"), F.lit(None).cast("int").alias("g"),
        F.lit(0).alias("x"),
    )
    dm = views.demographics_query(log).select(
        user_key("User").alias("user"), F.lit(None).cast("int").alias("d"), F.col("ExportedCount").alias("g"),
        F.lit(0).alias("x"),
    )
    ex = views.export_redcap(log).select(
        user_key("User").alias("user"), F.lit(None).cast("int").alias("d"), F.lit(None).cast("int").alias("g"),
        F.lit(1).alias("x"),
    )
    rows = ds.unionByName(dm).unionByName(ex).where(F.col("user").isNotNull())
    return rows.groupBy("user").agg(
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("dataset_records"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("demographics_exported"),
        F.sum("x").cast("bigint").alias("exports"),
    )


def sql_statement_reuse(log: DataFrame) -> DataFrame:
    """Cohort SQL run by at least two requests, keyed by the SHA-256 of the statement."""
    rows = views.count_query(log).where(F.col("SqlStatement").isNotNull())
    grouped = rows.groupBy("SqlStatement").agg(
        F.count_distinct("RequestId").alias("runs"),
        F.count_distinct(user_key("User")).alias("users"),
        F.min("QueryStartTime").alias("first_run"),
    )
    return grouped.where(F.col("runs") >= 2).select(
        F.sha2(F.col("SqlStatement"), 256).alias("statement_sha256"),
        F.length("SqlStatement").alias("length"),
        "runs",
        "users",
        "first_run",
    )


def count_query_duration_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: exact count and approximate p50, p90, p99 of count-query durations.

    ``percentile_approx`` keeps a bounded summary per group and returns values that occur
    in the data, with a rank error of about 1/accuracy.
    """
    rows = views.count_query(log).where(F.col("QueryExecutionTimeInSeconds").isNotNull())
    d = F.col("QueryExecutionTimeInSeconds").cast("double")
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    daily = rows.groupBy(F.to_date("QueryStartTime").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return daily.select("day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# Stage templates and the start templates that may own them.
STAGE_OWNERS = {
    T.COUNT_COMPILE: (T.COUNT_START,),
    T.COUNT_DONE: (T.COUNT_START,),
    T.COUNT_FAILED: (T.COUNT_START,),
    T.DATASET_COMPILE: (T.DATASET_START,),
    T.DATASET_DONE: (T.DATASET_START,),
    T.DEMOGRAPHICS_COMPILE: (T.DEMOGRAPHICS_START,),
    T.DEMOGRAPHICS_DONE: (T.DEMOGRAPHICS_START,),
    T.FETCH_FAILED: (T.DATASET_START, T.DEMOGRAPHICS_START),
    T.SAVE: (T.SAVE_START,),
    T.SAVE_FAILED: (T.SAVE_START,),
    T.HINTS_FOUND: (T.SEARCH,),
}


def orphan_stage_events(log: DataFrame) -> DataFrame:
    """Stage events whose RequestId is NULL or matches no start event that could own them.

    Start events are reduced to one row per RequestId with a flag per start type (a
    partial aggregation), then each stage row looks up its request with one left join.
    """
    starts = sorted({s for owners in STAGE_OWNERS.values() for s in owners})
    t = F.col("MessageTemplate")
    flags = (
        log.where(t.isin(starts) & F.col("RequestId").isNotNull())
        .groupBy("RequestId")
        .agg(*[F.max((t == s).cast("int")).alias(f"_s{i}") for i, s in enumerate(starts)])
    )
    stages = log.where(t.isin(list(STAGE_OWNERS))).select("Id", "Timestamp", "MessageTemplate", "RequestId")
    joined = stages.join(flags, "RequestId", "left")
    owned = F.lit(False)
    for stage, owners in STAGE_OWNERS.items():
        has = F.lit(False)
        for o in owners:
            has = has | F.coalesce(F.col(f"_s{starts.index(o)}") == 1, F.lit(False))
        owned = F.when(t == stage, has).otherwise(owned)
    return joined.where(~owned).select("Id", "Timestamp", "MessageTemplate", "RequestId")


def repeated_request_ids(log: DataFrame) -> DataFrame:
    """(RequestId, template) pairs logged more than once, with their count and time span."""
    rows = log.where(F.col("RequestId").isNotNull() & F.col("MessageTemplate").isNotNull())
    grouped = rows.groupBy("RequestId", "MessageTemplate").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("Timestamp").alias("first_seen"),
        F.max("Timestamp").alias("last_seen"),
    )
    return grouped.where(F.col("copies") > 1)


def family_stage_times(log: DataFrame, family: str) -> DataFrame:
    """Per RequestId of one family: earliest start, compile and finish, and the outcome."""
    start, compile_, done, failed = T.FAMILIES[family]
    t = F.col("MessageTemplate")
    rows = log.where(t.isin(start, compile_, done, failed) & F.col("RequestId").isNotNull())
    rows = rows.withColumn("_err", F.when(t == failed, json_scalar(parse_payload("Properties"), "$.Error")))
    return rows.groupBy("RequestId").agg(
        F.min(F.when(t == start, F.col("Timestamp"))).alias("start_time"),
        F.count(F.when(t == start, 1)).alias("_starts"),
        F.min(F.when(t == compile_, F.col("Timestamp"))).alias("_compile"),
        F.count(F.when(t == compile_, 1)).alias("_compiles"),
        F.min(F.when(t.isin(done, failed), F.col("Timestamp"))).alias("_finish"),
        F.count(F.when(t.isin(done, failed), 1)).alias("_finishes"),
        F.max(F.when(t == failed, F.col("_err").isNotNull())).alias("_failed"),
    ).withColumn("family", F.lit(family))


def unfinished_requests(log: DataFrame) -> DataFrame:
    """Start rows of requests that compiled but never completed or failed (reported as successes)."""
    out = []
    for family in T.FAMILIES:
        per_request = family_stage_times(log, family).where(
            (F.col("_compiles") > 0) & (F.col("_finishes") == 0)
        )
        start = T.FAMILIES[family][0]
        starts = events_of(log, start).where(F.col("RequestId").isNotNull())
        out.append(
            starts.join(per_request.select("RequestId"), "RequestId", "left_semi").select(
                "Id", F.lit(family).alias("family"), "RequestId", "User", "Timestamp"
            )
        )
    return out[0].unionByName(out[1]).unionByName(out[2])


def _whole_ms(end: str, start: str):
    """Milliseconds from start to end, truncated toward zero; NULL if either is missing."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div 1000")


def request_stage_latency(log: DataFrame) -> DataFrame:
    """Per family and request: waiting before compile, running after it, and one outcome."""
    out = []
    for family in T.FAMILIES:
        per_request = family_stage_times(log, family).where(F.col("_starts") > 0)
        out.append(
            per_request.select(
                "family",
                "RequestId",
                "start_time",
                _whole_ms("_compile", "start_time").alias("compile_ms"),
                _whole_ms("_finish", "_compile").alias("finish_ms"),
                F.when(F.col("_failed"), F.lit("failed"))
                .when(F.col("_finishes") > 0, F.lit("completed"))
                .otherwise(F.lit("open"))
                .alias("outcome"),
            )
        )
    return out[0].unionByName(out[1]).unionByName(out[2])


FAILURE_TEMPLATES = (T.COUNT_FAILED, T.FETCH_FAILED, T.SAVE_FAILED)


def error_text_summary(log: DataFrame) -> DataFrame:
    """Failures grouped by template and error pattern (first line, digit runs as #)."""
    rows = log.where(F.col("MessageTemplate").isin(list(FAILURE_TEMPLATES)))
    rows = rows.withColumn("_error", json_string(parse_payload("Properties"), "$.Error"))
    rows = rows.where(F.col("_error").isNotNull())
    first_line = F.regexp_extract("_error", r"^([^\r\n]*)", 1)
    error_class = trim_space(F.regexp_replace(first_line, "[0-9]+", "#"))
    return rows.groupBy("MessageTemplate", error_class.alias("error_class")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct(user_key("User")).alias("users"),
        F.min("Timestamp").alias("first_seen"),
        F.max("Timestamp").alias("last_seen"),
    )
