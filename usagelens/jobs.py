"""Ready-to-run jobs over a folder of tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``usage_log.parquet``,
``log_files.parquet`` (the incoming log directory as a binary-file listing) and
``loaded_files.parquet`` (the ledger of processed files), and returns a DataFrame.  Jobs
that load or store data write under a new folder inside the cluster's shared checkpoint
folder (``spark.checkpoint.dir``).  Parameters of the underlying plans keep their defaults
here; call the plan functions directly to change them.
"""

from __future__ import annotations

import os
import secrets
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import templates as T
from usagelens.operators import dedupe
from usagelens.plans import (
    access,
    activity,
    catalog,
    concepts,
    disclosure,
    drift,
    loading,
    models,
    requests,
    saved,
    sharing,
    similarity,
    trail,
    views,
    workload,
)
from usagelens.plans.refresh import load_and_refresh
from usagelens.plans.stored_views import StoredViews
from usagelens.schema import USAGE_LOG_COLUMNS
from usagelens.session import run_dir, stored
from usagelens.sinks.store import UsageStore
from usagelens.sources import files as file_rules
from usagelens.sources.framing import frame_log_records as _frame_log_records
from usagelens.tables import line_log_files, loaded_files, log_files, usage_log

# "Today" of the stored log directory: its files of this date are still being written.
DIRECTORY_TODAY = "20240430"
# Requests that ended before this instant leave the usage table.
ARCHIVE_BEFORE = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _store(spark: SparkSession, job: str) -> UsageStore:
    return UsageStore(spark, run_dir(spark, job))


# The eleven audit views.


def count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort counts with SQL, patient count, outcome and duration."""
    return views.count_query(usage_log(spark, tables_dir))


def count_query_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per criterion of every cohort definition."""
    return views.count_query_detail(usage_log(spark, tables_dir))


def dataset_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset fetches with date range, counts, outcome and duration."""
    return views.dataset_query(usage_log(spark, tables_dir))


def demographics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demographics fetches with counts, outcome and duration."""
    return views.demographics_query(usage_log(spark, tables_dir))


def concept_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concept-tree node expansions."""
    return views.concept_children(usage_log(spark, tables_dir))


def concept_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concept searches with hints found."""
    return views.concept_search(usage_log(spark, tables_dir))


def login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access tokens issued with their attestation."""
    return views.login(usage_log(spark, tables_dir))


def unauthorized_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused logins, naming the account from the error text."""
    return views.unauthorized_login(usage_log(spark, tables_dir))


def query_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts to save a query with their outcome."""
    return views.query_save(usage_log(spark, tables_dir))


def query_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to delete a saved query."""
    return views.query_delete(usage_log(spark, tables_dir))


def export_redcap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export projects created."""
    return views.export_redcap(usage_log(spark, tables_dir))


# Publishing and ad-hoc access.


def _name_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    counts = [
        spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, counts)


def publish_audit_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register UsageLog and the eleven views for SQL; one row per name with its row count."""
    names = views.register_views(usage_log(spark, tables_dir))
    return _name_counts(spark, names)


def materialize_audit_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each audit view as a Parquet table (overwritten on rerun); rows written per view."""
    log = usage_log(spark, tables_dir)
    root = run_dir(spark, "audit-views")
    written = []
    for name, view in views.VIEWS.items():
        path = f"{root}/{name}"
        view(log).write.mode("overwrite").parquet(path)
        written.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("view_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, written)


def events_of_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of one event type (here cohort count starts)."""
    return catalog.events_of_template(usage_log(spark, tables_dir), T.COUNT_START)


def json_path_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payload field of one event type (here a dataset's first date parameter)."""
    return catalog.json_path_extract(
        usage_log(spark, tables_dir), T.DATASET_COMPILE, "$.Context.Parameters[1].Value"
    )


# Default ad-hoc question: failures and mean duration of cohort counts per user.
AD_HOC_SQL = """
SELECT User, COUNT(*) AS runs,
       SUM(CASE WHEN NOT Success THEN 1 ELSE 0 END) AS failures,
       AVG(QueryExecutionTimeInSeconds) AS mean_duration
FROM v_CountQuery
GROUP BY User
"""


def ad_hoc_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyst SQL over UsageLog and the views (here failures per user of cohort counts)."""
    return catalog.ad_hoc_sql(spark, usage_log(spark, tables_dir), AD_HOC_SQL)


# Loading.


def load_log_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every new, closed file of the directory; the rows appended."""
    store = _store(spark, "load-directory")
    result = loading.load_log_directory(
        store, log_files(spark, tables_dir), DIRECTORY_TODAY, loaded_files(spark, tables_dir)
    )
    return result.rows.drop("source_file")


def load_specific_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one named file regardless of suffix, date and ledger (here today's file).

    The chosen file is the greatest name dated today in the directory, so the job shows
    that a file still being written can be loaded on purpose.
    """
    files = log_files(spark, tables_dir)
    store = _store(spark, "load-file")
    todays = files.where(F.col("file_name").contains(DIRECTORY_TODAY)).agg(F.max("file_name")).first()[0]
    result = loading.load_specific_file(store, files, todays or "")
    return result.rows.drop("source_file")


def load_latest_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only the greatest-named new closed file."""
    store = _store(spark, "load-latest")
    result = loading.load_latest_file(
        store, log_files(spark, tables_dir), DIRECTORY_TODAY, loaded_files(spark, tables_dir)
    )
    return result.rows.drop("source_file")


def select_files_to_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a directory load would read now: (path, file_name)."""
    chosen = file_rules.select_files_to_load(log_files(spark, tables_dir), loaded_files(spark, tables_dir), DIRECTORY_TODAY)
    return chosen.select("path", "file_name")


def frame_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON record of every .log file: file_name, record_no, record."""
    files = log_files(spark, tables_dir).where(F.col("file_name").endswith(".log"))
    return _frame_log_records(files)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects of a directory load, written to the store and read back as (file, raw, reason)."""
    store = _store(spark, "rejects")
    loading.load_log_directory(store, log_files(spark, tables_dir), DIRECTORY_TODAY, loaded_files(spark, tables_dir))
    return store.rejects()


def reload_files_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprocess the files dated 2024-04-01 to 2024-04-29 twice; the second run replaces the first."""
    store = _store(spark, "reload")
    files = log_files(spark, tables_dir)
    loading.reload_files(store, files, "20240401", "20240429", DIRECTORY_TODAY)
    result = loading.reload_files(store, files, "20240401", "20240429", DIRECTORY_TODAY)
    return result.rows


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per .log file: pieces loaded, ignored and rejected."""
    return loading.file_reconciliation(log_files(spark, tables_dir))


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: entries appended and files processed by a directory load."""
    store = _store(spark, "load-summary")
    result = loading.load_log_directory(
        store, log_files(spark, tables_dir), DIRECTORY_TODAY, loaded_files(spark, tables_dir)
    )
    return spark.createDataFrame(
        [(result.entries_loaded, result.files_processed)], "entries_loaded bigint, files_processed bigint"
    )


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written into a file dated differently from the record's local date."""
    return loading.late_record_report(log_files(spark, tables_dir))


def merge_usage_log_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a directory load into the usage table, inserting only missing copies."""
    log = usage_log(spark, tables_dir)
    store = _store(spark, "merge")
    staged = UsageStore(spark, f"{store.root}/batch")
    batch = loading.load_log_directory(
        staged, log_files(spark, tables_dir), DIRECTORY_TODAY, loaded_files(spark, tables_dir)
    ).rows.drop("source_file")
    inserted_path = f"{store.root}/inserted"
    dedupe.missing_copies(log, batch).write.mode("append").parquet(inserted_path)
    return log.unionByName(spark.read.parquet(inserted_path))


def refresh_materialized_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a stored count-query table current after a directory load with late stages."""
    log, files, ledger = usage_log(spark, tables_dir), log_files(spark, tables_dir), loaded_files(spark, tables_dir)
    store = _store(spark, "count-query")
    counts = StoredViews(spark, f"{store.root}/views", {"v_CountQuery": views.count_query})
    load_and_refresh(store, counts, log, files, DIRECTORY_TODAY, ledger)
    return counts.read("v_CountQuery")


def nightly_audit_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run: load new files, refresh the eleven stored views; what changed in each."""
    log, files, ledger = usage_log(spark, tables_dir), log_files(spark, tables_dir), loaded_files(spark, tables_dir)
    store = _store(spark, "nightly")
    return load_and_refresh(store, StoredViews(spark, f"{store.root}/views"), log, files, DIRECTORY_TODAY, ledger)


def load_lines_fast_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every new, closed file of a directory that holds one record per line; the rows appended."""
    files, ledger = line_log_files(spark, tables_dir), loaded_files(spark, tables_dir)
    result = loading.load_log_directory(_store(spark, "load-lines"), files, DIRECTORY_TODAY, ledger, lines=True)
    return result.rows.drop("source_file")


def take_back_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load two directories after the existing usage table, undo the first of these loads; all rows with their load's number."""
    store, ledger = _store(spark, "take-back"), loaded_files(spark, tables_dir)
    faulty = loading.load_log_directory(store, log_files(spark, tables_dir), DIRECTORY_TODAY, ledger)
    good = loading.load_log_directory(store, line_log_files(spark, tables_dir), DIRECTORY_TODAY, ledger, lines=True)
    store.take_back(faulty.load_id)
    loads = ((1, usage_log(spark, tables_dir)), (2, store.rows_of([faulty.load_id])), (3, store.rows_of([good.load_id])))
    return reduce(DataFrame.unionByName, (rows.select(F.lit(n).alias("load_no"), *USAGE_LOG_COLUMNS) for n, rows in loads))


def archive_old_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move requests that ended before March 2024 out of the usage table; the archived rows' ids and months."""
    store = _store(spark, "archive")
    store.add_rows(usage_log(spark, tables_dir))
    store.archive_requests(ARCHIVE_BEFORE)
    return store.archived().select("Id", "month")


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a directory load's payloads have that earlier ones lacked, and the reverse."""
    store, ledger = _store(spark, "drift"), loaded_files(spark, tables_dir)
    loaded = loading.load_log_directory(store, log_files(spark, tables_dir), DIRECTORY_TODAY, ledger).rows
    return drift.payload_schema_drift(usage_log(spark, tables_dir), loaded)


# De-duplication.


def dedupe_usage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage table without repeated records, written as a new table and read back."""
    path = f"{run_dir(spark, 'dedupe')}/usage_log"
    dedupe.dedupe_usage_log(usage_log(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records held more than once, with their copy count."""
    return dedupe.duplicate_records_report(usage_log(spark, tables_dir))


# Reports.


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per UTC day, as logged and folded."""
    return activity.daily_active_users(usage_log(spark, tables_dir))


def daily_activity_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day, counts of each kind of activity."""
    return activity.daily_activity_by_user(usage_log(spark, tables_dir))


def user_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first and last activity, active days and rows."""
    return activity.user_first_last_seen(usage_log(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, sessions separated by 30-minute idle gaps."""
    return activity.user_sessions(usage_log(spark, tables_dir))


def session_action_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged session, its event types in order."""
    return activity.session_action_sequence(usage_log(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per day (HyperLogLog++)."""
    return activity.approx_daily_active_users(usage_log(spark, tables_dir))


def count_query_failure_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort count runs, failures and unfinished per day."""
    return requests.count_query_failure_rate_daily(usage_log(spark, tables_dir))


def slowest_count_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 slowest cohort count requests, ties sharing a rank."""
    return requests.slowest_count_queries(usage_log(spark, tables_dir))


def dataset_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: fetches, users, failures, patients and records."""
    return requests.dataset_usage_summary(usage_log(spark, tables_dir))


def records_exported_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: dataset records, demographic rows and export projects."""
    return requests.records_exported_by_user(usage_log(spark, tables_dir))


def sql_statement_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort SQL run more than once."""
    return requests.sql_statement_reuse(usage_log(spark, tables_dir))


def count_query_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of cohort count durations per day."""
    return requests.count_query_duration_percentiles(usage_log(spark, tables_dir))


def orphan_stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage events that belong to no started request."""
    return requests.orphan_stage_events(usage_log(spark, tables_dir))


def repeated_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with an event type logged more than once."""
    return requests.repeated_request_ids(usage_log(spark, tables_dir))


def unfinished_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that compiled but never completed or failed."""
    return requests.unfinished_requests(usage_log(spark, tables_dir))


def peak_concurrent_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, how many queries ran at the same time at most."""
    return workload.peak_concurrent_queries(usage_log(spark, tables_dir))


def request_stage_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: time before and after compile, and a single outcome."""
    return requests.request_stage_latency(usage_log(spark, tables_dir))


def error_text_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures grouped by error pattern."""
    return requests.error_text_summary(usage_log(spark, tables_dir))


def concept_usage_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per concept: uses in cohort definitions, requests and users."""
    return concepts.concept_usage_frequency(usage_log(spark, tables_dir))


def top_concepts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most used concept URNs per month."""
    return concepts.top_concepts(usage_log(spark, tables_dir))


def concept_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of concepts used together in one definition."""
    return concepts.concept_cooccurrence(usage_log(spark, tables_dir))


def cohort_definition_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort definition: panels, sub-panels, items and excluded panels."""
    return concepts.cohort_definition_shape(usage_log(spark, tables_dir))


def cohort_refinement_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort count, the concepts added and dropped since the one before in its session."""
    return concepts.cohort_refinement_steps(usage_log(spark, tables_dir))


def numeric_filter_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per concept and filter type: numeric filter uses and value range."""
    return concepts.numeric_filter_usage(usage_log(spark, tables_dir))


def concept_expansion_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per concept-tree node: expansions and users."""
    return concepts.concept_expansion_frequency(usage_log(spark, tables_dir))


def search_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folded search term: searches, zero-hit searches and mean hints."""
    return concepts.search_term_frequency(usage_log(spark, tables_dir))


def approx_top_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent search terms, estimated with bounded memory."""
    return concepts.approx_top_search_terms(usage_log(spark, tables_dir))


def saved_query_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every saved query, upserted into a saved-query table."""
    state = saved.saved_query_latest_version(usage_log(spark, tables_dir))
    return saved.upsert_saved_queries(spark, f"{run_dir(spark, 'saved-queries')}/saved_queries", state)


def saved_then_deleted_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletions linked to the saved queries they removed."""
    return saved.saved_then_deleted_queries(usage_log(spark, tables_dir))


def template_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event types with volume, time span and reach."""
    return catalog.template_catalog(usage_log(spark, tables_dir))


def payload_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type, top-level payload keys and how often they occur."""
    return catalog.payload_key_profile(usage_log(spark, tables_dir))


def context_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type, the share of rows with each context column filled."""
    return catalog.context_field_completeness(usage_log(spark, tables_dir))


def level_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day and level."""
    return catalog.level_counts_daily(usage_log(spark, tables_dir))


def hourly_template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per hour and event type."""
    return catalog.hourly_template_counts(usage_log(spark, tables_dir))


def login_summary_by_institution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins by institution, session type and identification level."""
    return access.login_summary_by_institution(usage_log(spark, tables_dir))


def expired_documentation_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins attesting an expired document."""
    return access.expired_documentation_logins(usage_log(spark, tables_dir))


def identified_data_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset fetches in sessions granted identified data."""
    return access.identified_data_access(usage_log(spark, tables_dir))


def unusual_data_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a user fetched far more patients' data than before."""
    return access.unusual_data_access(usage_log(spark, tables_dir))


def user_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One timeline of what every account did, across the audit views."""
    return trail.user_audit_trail(usage_log(spark, tables_dir))


def usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, sessions and requests per month and institution, with subtotals."""
    return trail.usage_report(usage_log(spark, tables_dir))


def disclosure_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every release of patient data with the approval in force at that moment."""
    return disclosure.disclosure_register(usage_log(spark, tables_dir))


def differencing_risk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort counts that single out at most ten patients when set against an earlier one."""
    return disclosure.differencing_risk_counts(usage_log(spark, tables_dir))


def search_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term, how many searches led to a concept used within half an hour."""
    return concepts.search_success(usage_log(spark, tables_dir))


def shareable_usage_log(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """A stored copy of the usage table without names, tokens and query text.

    The secret behind the pseudonyms is by default that of the environment variable
    PSEUDONYM_SECRET; without one, each run uses a new secret that nobody keeps.
    """
    secret = secret or os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)
    return stored(sharing.shareable_usage_log(usage_log(spark, tables_dir), secret), "shareable-usage-log")


def refused_login_attempts_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused logins per account."""
    return access.refused_login_attempts_by_user(usage_log(spark, tables_dir))


def refused_login_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of at least five refusals of one account within ten minutes."""
    return access.refused_login_bursts(usage_log(spark, tables_dir))


def export_after_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each export, the latest dataset fetched before it in the session."""
    return access.export_after_dataset(usage_log(spark, tables_dir))


def shared_session_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked transitively through shared sessions or connections."""
    return access.shared_session_accounts(usage_log(spark, tables_dir))


def near_duplicate_sql_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of nearly identical cohort SQL statements."""
    return similarity.near_duplicate_sql_statements(usage_log(spark, tables_dir))


def query_failure_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out cohort counts with their predicted failure probability."""
    return models.query_failure_model(usage_log(spark, tables_dir))


def user_role_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped into roles by their activity mix."""
    return models.user_role_clustering(usage_log(spark, tables_dir))


# Streaming: the stored tables replayed as streams.


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(f"{path}*")


def stream_ingest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log directory ingested as a stream of arriving files, each loaded once."""
    from usagelens.streaming import jobs as streams

    root = run_dir(spark, "stream-ingest")
    store = UsageStore(spark, f"{root}/store")
    files = _stream(spark, tables_dir, "log_files")
    return streams.stream_ingest_logs(
        spark, files, store, f"{root}/checkpoint", DIRECTORY_TODAY, loaded_files(spark, tables_dir)
    )


def stream_template_counts_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows per template, maintained while the usage table streams in."""
    from usagelens.streaming import jobs as streams

    root = run_dir(spark, "stream-hourly")
    return streams.stream_template_counts_windowed(
        spark, _stream(spark, tables_dir, "usage_log"), f"{root}/checkpoint", f"{root}/out"
    )


def stream_count_query_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort count outcomes as stages stream in, waiting at most six hours per stage."""
    from usagelens.streaming import jobs as streams

    root = run_dir(spark, "stream-counts")
    return streams.stream_count_query_outcomes(
        spark, _stream(spark, tables_dir, "usage_log"), f"{root}/checkpoint", f"{root}/out"
    )


def stream_refused_login_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for accounts refused three times within ten minutes, as refusals stream in."""
    from usagelens.streaming import jobs as streams

    root = run_dir(spark, "stream-alerts")
    return streams.stream_refused_login_alerts(
        spark, _stream(spark, tables_dir, "usage_log"), f"{root}/checkpoint", f"{root}/out"
    )


def stream_dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage table streamed through first-copy de-duplication."""
    from usagelens.streaming import jobs as streams

    root = run_dir(spark, "stream-dedupe")
    return streams.stream_dedupe_records(
        spark, _stream(spark, tables_dir, "usage_log"), f"{root}/checkpoint", f"{root}/out"
    )
