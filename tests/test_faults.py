"""Records, merges, reloads and streams in the cases that are easy to get wrong.

All log records here are made up for the tests.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from usagelens.operators.components import connected_components
from usagelens.operators.dedupe import missing_copies
from usagelens.operators.ingest import classify_pieces
from usagelens.plans.loading import load_specific_file
from usagelens.schema import USAGE_LOG_COLUMNS
from usagelens.sinks.store import UsageStore
from usagelens.streaming.jobs import stream_template_counts_windowed

LOG_DDL = ", ".join(f"`{c}` " + ("timestamp" if c == "Timestamp" else "string") for c in USAGE_LOG_COLUMNS)


def log_row(**values):
    return tuple(values.get(c) for c in USAGE_LOG_COLUMNS)


def test_components_ignore_missing_ends_and_self_links(spark):
    links = spark.createDataFrame([(3, 2), (2, 1), (5, 5), (None, 1), (8, 9), (9, 8)], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (8, 8), (9, 8)]


def test_merging_a_batch_twice_inserts_nothing_even_without_renderings(spark):
    at = datetime(2024, 1, 2, 3, 4)
    batch = spark.createDataFrame([log_row(Id=str(i), Timestamp=at, MessageTemplate="t", Properties="{}") for i in range(2)], LOG_DDL)
    first = missing_copies(batch.limit(0), batch)
    assert first.count() == 2
    assert missing_copies(batch, batch).count() == 0


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("{'Timestamp': '2024-01-01T00:00:00Z', 'Properties': {}}", "not a JSON object"),
        (json.dumps({"Timestamp": "2024-01-01T00:00:00Z", "Properties": '{"a":1}'}), "Properties is not an object"),
        (json.dumps({"Timestamp": "2024-01-01T00:00:00Z", "Properties": [1]}), "Properties is not an object"),
        (json.dumps({"Timestamp": "2024-01-01T00:00:00Z", "properties": {"a": 1}}), None),
    ],
)
def test_reject_reasons(spark, text, reason):
    pieces = spark.createDataFrame([("a.log", "record", text)], "file_name string, kind string, text string")
    assert classify_pieces(pieces).first()["reason"] == reason


def test_a_reload_that_yields_nothing_leaves_no_old_rows(spark, workdir):
    store = UsageStore(spark, workdir + "/store")
    record = json.dumps({"Timestamp": "2024-01-01T00:00:00Z", "MessageTemplate": "gone", "Properties": {}})
    files = spark.createDataFrame(
        [("/x/a.log", "a.log", bytearray(f"{record}\nstray text\n".encode()))], "path string, file_name string, content binary"
    )
    assert load_specific_file(store, files, "a.log").entries_loaded == 1
    assert store.rejects().count() == 1
    clean = files.withColumn("content", F.lit(record.encode()))
    assert load_specific_file(store, clean, "a.log", ignored=["gone"]).entries_loaded == 0
    assert store.usage_rows().count() == store.rejects().count() == 0


def test_rows_years_late_still_count_after_a_restart(spark, workdir):
    source = workdir + "/in"
    for year, rows in ((2026, 1), (2024, 2)):
        late = [log_row(Id=f"{year}-{i}", Timestamp=datetime(year, 1, 1), MessageTemplate="t") for i in range(rows)]
        spark.createDataFrame(late, LOG_DDL).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(LOG_DDL).parquet(source)
        counts = stream_template_counts_windowed(spark, stream, workdir + "/checkpoint", workdir + "/out")
    assert sorted((r["window_start"].year, r["rows"]) for r in counts.collect()) == [(2024, 2), (2026, 1)]
