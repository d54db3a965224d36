"""Streaming jobs over arriving log files and over the usage table read as a stream.

Each job takes a streaming DataFrame, a checkpoint folder and an output folder, runs
until the available input is processed (``availableNow``), and returns the stored
result.  A restart with the same checkpoint resumes after the last committed batch; sinks
are idempotent per batch, so a replayed batch neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import templates as T
from usagelens.functions import user_key
from usagelens.operators.dedupe import CONTENT_COLUMNS
from usagelens.plans import loading, views
from usagelens.schema import DEFAULT_IGNORED_TEMPLATES, USAGE_LOG_COLUMNS
from usagelens.sinks.store import UsageStore
from usagelens.sources.files import select_files_to_load, with_log_suffix
from usagelens.streaming.sinks import KeyedBatchSink


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_ingest_logs(
    spark: SparkSession,
    files: DataFrame,
    store: UsageStore,
    checkpoint: str,
    today: str,
    ledger: DataFrame | None = None,
    ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES,
) -> DataFrame:
    """Load arriving log files exactly once, with the directory load's rules.

    ``files`` is a stream of file rows (path, file_name, content), for example
    ``readStream.format("binaryFile")``.  Every micro-batch selects its closed, unprocessed
    files and publishes their rows and ledger entries together, so a replayed batch finds them
    done or loads them anew.  Files named for today are
    still being written and the stream will not show them again, so their paths are stored;
    the first run after they are closed reads them anew and loads them, even if no other file
    has arrived.  It fails if such a file is gone.  Returns the stored usage rows.
    """

    def known() -> DataFrame:
        own = store.ledger().select("file_name")
        return own if ledger is None else own.unionByName(ledger.select("file_name"))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        store.defer_files(with_log_suffix(batch).where(F.col("file_name").contains(today)))
        loading.load_files(store, batch, select_files_to_load(batch, known(), today), ignored)

    _run(files.writeStream.foreachBatch(load_batch), checkpoint)
    closed = select_files_to_load(store.deferred(), known(), today)
    if not closed.isEmpty():
        loading.load_files(store, store.deferred(), closed, ignored)
    return store.usage_rows()


HOURLY_DDL = "window_start timestamp, MessageTemplate string, rows bigint"


def stream_template_counts_windowed(
    spark: SparkSession, log_stream: DataFrame, checkpoint: str, output: str
) -> DataFrame:
    """Rows per one-hour UTC window and template, maintained while the log streams in.

    Each micro-batch is counted by itself and its counts are stored under its number; reading
    adds them up.  Nothing is kept between batches, so a row counts however late it comes, and
    a batch that is repeated after a restart replaces its own counts.
    """
    hour = F.window("Timestamp", "1 hour")["start"]
    rows = log_stream.where(F.col("Timestamp").isNotNull()).select(hour.alias("window_start"), "MessageTemplate")
    sink = KeyedBatchSink(spark, output, ["window_start", "MessageTemplate"])
    _run(rows.writeStream.foreachBatch(_counted(sink, "rows")), checkpoint)
    return sink.totals(HOURLY_DDL, "rows")


def _counted(sink: KeyedBatchSink, count: str):
    """Store how often each key of ``sink`` occurs in a micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.groupBy(*sink.keys).agg(F.count(F.lit(1)).alias(count)), batch_id)

    return write


ALERT_DDL = "user string, window_start timestamp, attempts bigint"


def stream_refused_login_alerts(
    spark: SparkSession,
    log_stream: DataFrame,
    checkpoint: str,
    output: str,
    threshold: int = 3,
) -> DataFrame:
    """Accounts refused at least ``threshold`` times in a ten-minute UTC window, with all their attempts.

    The refused account is read from the error text as in the unauthorized-login view.  The state
    keeps the attempts of each account and window for good, so refusals count however late they
    come.  The alert itself is stored below ``output``/alerts once, by the micro-batch in which the
    threshold is reached; a repeated batch replaces its own alerts and repeats no earlier ones.
    """
    refused = views.unauthorized_login(log_stream).withColumn("user", user_key("User"))
    refused = refused.where(F.col("user").isNotNull() & F.col("Timestamp").isNotNull())
    attempts = refused.groupBy("user", F.window("Timestamp", "10 minutes")["start"].alias("window_start"))
    keys = ["user", "window_start"]
    totals, alerts = KeyedBatchSink(spark, f"{output}/attempts", keys), KeyedBatchSink(spark, f"{output}/alerts", keys)

    def alert(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col("attempts") >= threshold).persist()
        totals.write_batch(reached, batch_id)
        alerts.write_batch(reached.join(alerts.before(ALERT_DDL, batch_id), keys, "left_anti"), batch_id)
        reached.unpersist()

    counted = attempts.agg(F.count(F.lit(1)).alias("attempts"))
    _run(counted.writeStream.outputMode("update").foreachBatch(alert), checkpoint)
    return totals.current(ALERT_DDL)


def stream_dedupe_records(
    spark: SparkSession, log_stream: DataFrame, checkpoint: str, output: str
) -> DataFrame:
    """Pass each record on only the first time a copy of it arrives.

    Copies are rows equal in every column but Id (NULLs equal).  The state keeps one
    SHA-256 digest per distinct record rather than the record, and has no expiry because
    copies can arrive arbitrarily late.  The Parquet file sink commits each batch exactly
    once through its metadata log.  Returns the de-duplicated table.
    """
    fields = [F.unix_micros("Timestamp").alias("Timestamp") if c == "Timestamp" else F.col(c) for c in CONTENT_COLUMNS]
    digest = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    firsts = log_stream.withColumn("_digest", digest).dropDuplicates(["_digest"]).select(*USAGE_LOG_COLUMNS)
    _run(firsts.writeStream.format("parquet").option("path", output), checkpoint)
    return spark.read.parquet(output)


COUNT_QUERY_DDL = (
    "Timestamp timestamp, User string, SessionId string, SqlStatement string, PatientCount string, "
    "Success boolean, QueryStartTime timestamp, QueryEndTime timestamp, "
    "QueryExecutionTimeInSeconds decimal(18,1), Error string, RequestId string, ActionId string, "
    "ActionName string, RequestPath string, SourceContext string"
)


def stream_count_query_outcomes(
    spark: SparkSession,
    log_stream: DataFrame,
    checkpoint: str,
    output: str,
    bound_hours: int = 6,
) -> DataFrame:
    """Cohort count outcomes maintained as stages stream in, each stage waited for at most ``bound``.

    Every micro-batch appends its count-request rows to a stage table (one partition per
    batch, replaced on replay), then recomputes the bounded count view for the requests the
    batch touched, over all their stored stage rows, and upserts those requests' rows by
    RequestId.  A stage pairs with a start only within [start, start + bound].
    """
    stages_path = f"{output}/stages"
    results = KeyedBatchSink(spark, f"{output}/results", ["RequestId"])
    stage_sink = KeyedBatchSink(spark, stages_path, ["Id"])
    counted = log_stream.where(F.col("MessageTemplate").isin(list(T.FAMILIES["count"])))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*USAGE_LOG_COLUMNS).persist()
        stage_sink.write_batch(batch, batch_id)
        touched = batch.where(F.col("RequestId").isNotNull()).select("RequestId").distinct()
        stored = spark.read.parquet(stages_path).where(F.col("batch_id") <= batch_id).drop("batch_id")
        relevant = stored.join(touched, "RequestId", "left_semi")
        results.write_batch(views.bounded_count_query(relevant, bound_hours), batch_id)
        batch.unpersist()

    _run(counted.writeStream.foreachBatch(process), checkpoint)
    return results.current(COUNT_QUERY_DDL)
