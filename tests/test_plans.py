"""Plan shape checks: pushed filters, pruned columns, no Python in the views."""

import os

from pyspark.sql import functions as F

from usagelens.plans import views
from usagelens.tables import usage_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_template_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(views.export_redcap(usage_log(spark, sf001)))
    assert "PushedFilters: [IsNotNull(MessageTemplate), EqualTo(MessageTemplate,Creating REDCap Project" in plan
    assert "Properties" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_views_run_without_python(spark, sf001):
    log = usage_log(spark, sf001)
    for name, view in views.VIEWS.items():
        plan = _plan(view(log))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_request_joins_do_not_shuffle_payload_text(spark, sf001):
    plan = _plan(views.count_query(usage_log(spark, sf001)))
    for exchange in plan.split("Exchange")[1:]:
        assert "Properties#" not in exchange.split("\n")[0]


def test_stream_results_equal_batch(spark, sf001):
    from usagelens import jobs
    from usagelens.operators.dedupe import CONTENT_COLUMNS
    from usagelens.plans import catalog

    log = usage_log(spark, sf001)
    hourly = jobs.stream_template_counts_windowed(spark, sf001)
    assert hourly.exceptAll(catalog.hourly_template_counts(log)).count() == 0
    assert catalog.hourly_template_counts(log).exceptAll(hourly).count() == 0
    deduped = jobs.stream_dedupe_records(spark, sf001)
    assert deduped.count() == log.select(*CONTENT_COLUMNS).distinct().count()
    outcomes = jobs.stream_count_query_outcomes(spark, sf001)
    bounded = views.bounded_count_query(log, 6)
    assert outcomes.exceptAll(bounded).count() == 0 and bounded.exceptAll(outcomes).count() == 0


def test_stream_ingest_equals_directory_load(spark, sf001):
    from usagelens import jobs

    streamed = jobs.stream_ingest_logs(spark, sf001)
    loaded = jobs.load_log_directory(spark, sf001)
    cols = [c for c in loaded.columns if c != "Id"]
    assert streamed.select(cols).exceptAll(loaded.select(cols)).count() == 0
    assert loaded.select(cols).exceptAll(streamed.select(cols)).count() == 0
    assert os.path.isdir(spark.conf.get("spark.checkpoint.dir"))
    assert streamed.where(F.col("Id").isNull()).count() == 0
