"""Loads that can be taken back or merged, line-per-record files, numbers as written, and stored views.

All log records here are made up for the tests.
"""

import json

import pytest
from golden import GOLDEN_LOG
from pyspark.sql import functions as F

from usagelens.functions.json import json_fragment, json_scalar, parse_payload
from usagelens.operators.ingest import classify_pieces
from usagelens.plans import loading, views
from usagelens.plans.refresh import load_and_refresh
from usagelens.plans.stored_views import StoredViews
from usagelens.schema import COLUMN_WIDTHS, USAGE_LOG_COLUMNS
from usagelens.sinks.store import UsageStore
from usagelens.sources.files import list_log_directory
from usagelens.tables import line_log_files, log_files, usage_log

TODAY = "20240430"


def record(text='"a":1', **more):
    return json.dumps({"Timestamp": "2024-01-01T00:00:00Z", **more})[:-1] + ', "Properties": {%s}}' % text


def classified(spark, text):
    pieces = spark.createDataFrame([("a.log", "record", text)], "file_name string, kind string, text string")
    return classify_pieces(pieces).first()


def files_of(spark, **texts):
    rows = [(f"/x/{name}.log", f"{name}.log", bytearray(text.encode())) for name, text in texts.items()]
    return spark.createDataFrame(rows, "path string, file_name string, content binary")


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (record('"a":1,"a":2'), None),
        (record('"a":{"b":1,"b":1.50}'), None),
        (record()[:-1] + ', "Renderings": {"k":1,"k":2}}', None),
        (record('"Properties":"{}"'), None),
        (record('"a":NaN'), "not a JSON object"),
        (record() + record(), "not a JSON object"),
        (record() + "],[{}", "not a JSON object"),
        (json.dumps({"Timestamp": "2024-01-01T00:00:00Z", "Properties": '{"a":1}', "Other": {"Properties": {}}}), "Properties is not an object"),
    ],
)
def test_which_records_are_rejected(spark, text, reason):
    assert classified(spark, text)["reason"] == reason


@pytest.mark.parametrize("column", COLUMN_WIDTHS)
def test_each_column_holds_its_width_and_no_more(spark, column):
    for length, reason in ((COLUMN_WIDTHS[column], None), (COLUMN_WIDTHS[column] + 1, "value longer than its column")):
        value = "é" * length
        text = record(**{column: value}) if column in ("Level", "MessageTemplate") else record(f'"{column}":"{value}"')
        assert classified(spark, text)["reason"] == reason


def test_numbers_come_back_as_written(spark):
    payload = '{"a":1.50,"b":[1e3,-0,100.0,7],"c":{"n":12345678901234567890123456789012345678901234567890},"s":"x: 1.50","a2":1,"a2":2.0}'
    assert classified(spark, record(payload[1:-1]))["Properties"] == payload
    row = spark.createDataFrame([(payload,)], "Properties string").select(
        *[json_scalar(parse_payload(), p).alias(n) for n, p in {"a": "$.a", "b": "$.b[0]", "c": "$.c.n", "s": "$.s", "d": "$.a2"}.items()],
        json_fragment(parse_payload(), "$.b").alias("f"),
    )
    assert tuple(row.first()) == ("1.50", "1e3", json.loads(payload, parse_int=str)["c"]["n"], "x: 1.50", "2.0", "[1e3,-0,100.0,7]")


def test_lines_equal_framing_and_a_bad_line_leaves_its_neighbours_alone(spark, sf01, workdir):
    files = line_log_files(spark, sf01)
    whole = files_of(spark, a="﻿" + GOLDEN_LOG.replace("\n", "\r\n\r\n") + "\n" + record('"a":" {"'))
    columns = [c for c in USAGE_LOG_COLUMNS if c != "Id"]
    rows = []
    for lines in (True, False):
        store = UsageStore(spark, f"{workdir}/{lines}")
        rows.append(loading.load_files(store, whole, whole, lines=lines).rows.select(columns))
        assert store.rejects().count() == 0
    assert rows[0].count() == len(GOLDEN_LOG.splitlines()) and rows[0].exceptAll(rows[1]).isEmpty() and rows[1].exceptAll(rows[0]).isEmpty()
    store = UsageStore(spark, f"{workdir}/bad")
    bad = files_of(spark, a=f"{record()}\r{{ broken\n{record()} {record()}\n \t\n{record()}")
    assert loading.load_files(store, bad, bad, lines=True).entries_loaded == 2
    assert store.rejects().count() == 2
    assert loading.load_log_directory(UsageStore(spark, f"{workdir}/all"), files, TODAY, lines=True).entries_loaded > 0


def test_a_directory_is_listed_without_its_contents(spark, workdir):
    for name, text in (("api-1 {x}.log", record()), ("b.log", f"{record()}\n{record()}"), ("c.txt", "other")):
        with open(f"{workdir}/{name}", "w") as file:
            file.write(text)
    files = list_log_directory(spark, workdir)
    assert "content" not in files.columns
    for lines in (True, False):
        store = UsageStore(spark, f"{workdir}/store-{lines}")
        first = loading.load_log_directory(store, files, TODAY, lines=lines)
        assert (first.entries_loaded, first.files_processed) == (3, 2)
        assert loading.load_log_directory(store, files, TODAY, lines=lines).files_processed == 0


def test_taking_a_load_back_removes_its_rows_only_and_merging_changes_nothing(spark, workdir):
    store = UsageStore(spark, f"{workdir}/store")
    one, two = files_of(spark, a=record(), b="stray"), files_of(spark, c=f"{record()}\n{record()}")
    first, second = (loading.load_log_directory(store, files, TODAY) for files in (one, two))
    store.merge_batches()
    assert store.usage_rows().count() == 3 and store.rejects().count() == 1
    for _ in range(2):
        store.take_back(first.load_id)
        assert store.usage_rows().count() == store.rows_of([second.load_id]).count() == 2
        assert store.rejects().count() == 0 and [r["file_name"] for r in store.ledger().collect()] == ["c.log"]
    again = loading.load_log_directory(store, one, TODAY)
    assert again.entries_loaded == 1 and store.usage_rows().count() == 3


def test_an_unpublished_load_is_not_seen(spark, workdir):
    store, files = UsageStore(spark, f"{workdir}/store"), files_of(spark, a=record())
    staged = store.stage("stopped", files, record=True)
    store.write_load("stopped", loading.stored_pieces(classify_pieces(loading.frame_pieces(files))))
    assert staged.count() == 1 and store.usage_rows().count() == store.ledger().count() == 0


def test_stored_views_follow_late_stages(spark, workdir):
    """The log's first rows, then the rest of it, in which stages of known requests arrive."""
    lines = GOLDEN_LOG.splitlines()
    files = files_of(spark, a="\n".join(lines[0::2]), b="\n".join(lines[1::2]))
    store = UsageStore(spark, f"{workdir}/store")
    loading.load_files(store, files, files.where("file_name = 'a.log'"))
    log = store.usage_rows()
    later = UsageStore(spark, f"{workdir}/later")
    stored = StoredViews(spark, f"{workdir}/views")
    ledger = spark.createDataFrame([("a.log",)], "file_name string")
    changes = {r["view_name"]: r for r in load_and_refresh(later, stored, log, files, TODAY, ledger).collect()}
    everything = log.unionByName(later.usage_rows())
    for name, view in views.VIEWS.items():
        old, new, now = view(log), view(everything), stored.read(name)
        assert now.columns == new.columns
        assert now.exceptAll(new).isEmpty() and new.exceptAll(now).isEmpty()
        counts = (old.count(), new.count(), old.exceptAll(new).count(), new.exceptAll(old).count())
        assert tuple(changes[name])[1:] == counts
    again = load_and_refresh(later, stored, log, files, TODAY, ledger).collect()
    assert all(r["rows_before"] == r["rows_after"] and r["rows_added"] == r["rows_removed"] == 0 for r in again)


def test_only_names_are_exchanged_when_files_are_chosen(spark, sf01):
    files = log_files(spark, sf01)
    read = loading.read_chosen(files, files.select("path", "file_name").where(F.col("file_name").endswith(".log")))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert usage_log(spark, sf01).count() > 0
