import os

from pyspark.sql import functions as F

from usagelens.plans import loading
from usagelens.sinks.store import UsageStore
from usagelens.sources import files as file_rules
from usagelens.tables import loaded_files, log_files

TODAY = "20240430"


def _store(spark, workdir, name="store"):
    return UsageStore(spark, os.path.join(workdir, name))


def test_file_selection_rules(spark):
    files = spark.createDataFrame(
        [(f"/logs/{n}", n) for n in ["api-20190721.log", "api-20190722.log", "api-20190723.log", "api-20190724.log", "notes.txt"]],
        "path string, file_name string",
    )
    ledger = spark.createDataFrame([("api-20190721.log",), ("api-20190721.log",)], "file_name string")
    chosen = file_rules.select_files_to_load(files, ledger, "20190724")
    assert sorted(r.file_name for r in chosen.collect()) == ["api-20190722.log", "api-20190723.log"]
    latest = file_rules.select_latest_file(files, ledger, "20190724").collect()
    assert [r.file_name for r in latest] == ["api-20190723.log"]


def test_directory_load_records_files_and_second_run_loads_nothing(spark, sf01, workdir):
    store = _store(spark, workdir)
    files, ledger = log_files(spark, sf01), loaded_files(spark, sf01)
    first = loading.load_log_directory(store, files, TODAY, ledger)
    n = first.rows.count()
    assert n == first.entries_loaded > 0
    assert first.files_processed == file_rules.select_files_to_load(files, ledger, TODAY).count()
    assert first.rows.select("Id").distinct().count() == n
    second = loading.load_log_directory(store, files, TODAY, ledger)
    assert second.entries_loaded == 0 and second.files_processed == 0
    assert store.usage_rows().count() == n


def test_retry_after_data_write_replaces_partial_output(spark, sf01, workdir):
    store = _store(spark, workdir)
    files, ledger = log_files(spark, sf01), loaded_files(spark, sf01)
    chosen = file_rules.select_files_to_load(files, ledger, TODAY)
    loading.load_files(store, files, chosen, record=False)
    assert store.ledger().count() == 0
    again = loading.load_log_directory(store, files, TODAY, ledger)
    expected = loading.load_log_directory(_store(spark, workdir, "clean"), files, TODAY, ledger)
    assert again.rows.count() == expected.rows.count()
    cols = [c for c in again.rows.columns if c != "Id"]
    assert again.rows.select(cols).exceptAll(expected.rows.select(cols)).count() == 0


def test_reconciliation_law_and_rejects(spark, sf01):
    files = log_files(spark, sf01)
    rec = loading.file_reconciliation(files).collect()
    for r in rec:
        assert r.records == r.loaded + r.ignored + r.rejected
    assert any(r.records == 0 for r in rec)
    rejects = loading.quarantine_rejects(files.where(F.col("file_name").endswith(".log")))
    assert rejects.count() == sum(r.rejected for r in rec)


def test_specific_missing_file_loads_nothing(spark, sf01, workdir):
    result = loading.load_specific_file(_store(spark, workdir), log_files(spark, sf01), "no-such-file.log")
    assert result.entries_loaded == 0 and result.rows.count() == 0


def test_reload_twice_leaves_same_table(spark, sf01, workdir):
    store = _store(spark, workdir)
    files = log_files(spark, sf01)
    loading.reload_files(store, files, "20240401", "20240429", TODAY)
    n = store.usage_rows().count()
    loading.reload_files(store, files, "20240401", "20240429", TODAY)
    assert store.usage_rows().count() == n > 0
