"""Archived requests and payload shapes; the log records with invented keys are made up for the tests."""

from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from usagelens.plans import views
from usagelens.plans.drift import payload_schema_drift, value_paths
from usagelens.schema import USAGE_LOG_COLUMNS
from usagelens.sinks.store import UsageStore
from usagelens.tables import usage_log

CUTOFF = datetime(2024, 3, 1, tzinfo=timezone.utc)


def test_old_requests_move_whole_and_only_once(spark, sf01, workdir):
    log = usage_log(spark, sf01)
    store = UsageStore(spark, workdir)
    load = store.add_rows(log)
    store.archive_requests(CUTOFF)
    times = {}
    records = log.select("Id", "RequestId", "Timestamp").collect()
    for r in records:
        times.setdefault(r["RequestId"] or r["Id"], []).append(r["Timestamp"])
    latest = {k: max(t) for k, t in times.items() if None not in t}
    limit = CUTOFF.replace(tzinfo=None)
    expected = {r["Id"]: latest.get(r["RequestId"] or r["Id"]) for r in records}
    expected = {k: t.date().replace(day=1) for k, t in expected.items() if t and t < limit}
    archived = store.archived()
    assert {r["Id"]: r["month"] for r in archived.select("Id", "month").collect()} == expected
    rest = store.usage_rows()
    both = rest.unionByName(archived.select(*USAGE_LOG_COLUMNS))
    assert both.count() == log.count() and both.exceptAll(log).isEmpty()
    for view in (views.count_query, views.concept_search, views.query_save):
        assert Counter(view(rest).collect()) + Counter(view(archived).collect()) == Counter(view(log).collect())

    events = len(store._journal())
    store.archive_requests(CUTOFF)
    assert len(store._journal()) == events
    store.take_back(load)
    assert store.archived().isEmpty() and store.usage_rows().isEmpty()


def test_rows_of_no_file_stay_spread_over_tasks(spark, sf01, workdir):
    # Settings as with tables too large for Spark to broadcast by itself; each stored file is a task's input.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "4m"}
    before = {k: spark.conf.get(k) for k in settings}
    store = UsageStore(spark, workdir)
    store.add_rows(usage_log(spark, sf01).repartition(4))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = store.usage_rows().groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == 4


def test_paths_of_all_values():
    found = value_paths('{"a":[{"b":1},{"b":null},[2.5]],"c.d":{},"e":true}')
    assert found == sorted(
        [("$", "object"), ("$.a", "array"), ("$.a[]", "object"), ("$.a[]", "array"), ("$.a[].b", "number"), ("$.a[].b", "null")]
        + [("$.a[][]", "number"), ("$.c.d", "object"), ("$.e", "boolean")]
    )
    assert [value_paths(x) for x in (None, "", "[1]", "{", '{"a":NaN}')] == [[]] * 5


def test_drift_names_what_only_one_side_has(spark):
    sides = (
        [("t", '{"a":1,"b":{"c":"x"}}'), ("t", '{"a":1}'), ("t", "cut {"), ("old", '{"z":1}'), (None, '{"n":1}')],
        [("t", '{"a":"1","b":{}}'), ("t", '{"a":1}'), ("t", '{"a":1}'), ("t", "{}"), ("new", '{"y":1}'), (None, "{}")],
    )
    before, after = (spark.createDataFrame(rows, "MessageTemplate string, Properties string") for rows in sides)
    found = {tuple(r) for r in payload_schema_drift(before, after).collect()}
    assert found == {("t", "$.b.c", "string", "gone", 1, 0.5), ("t", "$.a", "string", "new", 1, 0.25)}
