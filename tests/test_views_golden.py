from datetime import datetime
from decimal import Decimal

import pytest

from tests.golden import golden_records
from usagelens.operators.ingest import ingest_records
from usagelens.plans import views


@pytest.fixture(scope="module")
def log(spark):
    return ingest_records(golden_records(spark)).cache()


def test_loads_every_record_but_the_ignored_one(log):
    assert log.count() == 21


def test_count_query_failure_wins_and_duration_is_in_tenths(log):
    rows = views.count_query(log).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.PatientCount == "46"
    assert r.Success is False
    assert r.Error == "timeout"
    assert r.QueryStartTime == datetime(2019, 7, 22, 22, 10, 10)
    assert r.QueryEndTime == datetime(2019, 7, 22, 22, 10, 10, 600000)
    assert r.QueryExecutionTimeInSeconds == Decimal("5.0")
    assert r.User == "ann@example.org"


def test_count_query_detail_flattens_items(log):
    rows = sorted(views.count_query_detail(log).collect(), key=lambda r: r.PanelItemIndex)
    assert [r.PanelItemIndex for r in rows] == [0, 5]
    first, second = rows
    assert first.ConceptId == "00000000-0000-0000-0000-00000000000a"
    assert first.DateFilterStart is None
    assert first.DateFilterEnd == datetime(2019, 7, 1)
    assert (first.NumericFilterValue1, first.NumericFilterValue2) == ("18", "65")
    assert (second.NumericFilterValue1, second.NumericFilterValue2) == (None, None)
    assert first.JoinSequenceIncrement == "3"


def test_dataset_query_dates_counts_and_braced_guid(log):
    r = views.dataset_query(log).collect()[0]
    assert r.StartDateParam == datetime(2019, 1, 1)
    assert r.EndDateParam == datetime(2019, 6, 30)
    assert (r.PatientCount, r.RecordCount) == (46, 900)
    assert r.DatasetId == "00000000-0000-0000-0000-00000000000c"
    assert r.Success is True
    assert r.QueryExecutionTimeInSeconds == Decimal("10.0")


def test_demographics_query_ignores_orphan_failure(log):
    rows = views.demographics_query(log).collect()
    assert len(rows) == 1
    assert (rows[0].ExportedCount, rows[0].TotalAggregatedCount) == (40, 46)
    assert rows[0].Success is True
    assert rows[0].QueryExecutionTimeInSeconds == Decimal("2.6")


def test_small_views(log):
    child = views.concept_children(log).collect()[0]
    assert child.Concept.endswith("000d") and child.User is None
    search = views.concept_search(log).collect()[0]
    assert (search.SearchTerm, search.HintsFound) == ("asthma", 3)
    token = views.login(log).collect()[0]
    assert (token.SessionType, token.IsIdentified, token.DocExpirationDate) == ("Research", False, None)
    refused = views.unauthorized_login(log).collect()[0]
    assert refused.User == "DOM\\bo"
    save = views.query_save(log).collect()[0]
    assert (save.Version, save.Success, save.Error, save.Category) == (2, False, "conflict", "")
    delete = views.query_delete(log).collect()[0]
    assert (delete.QueryId, delete.Force) == ("abc", True)
    assert views.export_redcap(log).count() == 1


def test_view_columns_have_the_published_layout(log):
    expected = {
        "v_CountQuery": 15, "v_CountQueryDetail": 28, "v_DatasetQuery": 23, "v_DemographicsDatasetQuery": 16,
        "v_ConceptChildren": 9, "v_ConceptSearch": 10, "v_Login": 13, "v_UnauthorizedLogin": 8,
        "v_QuerySave": 15, "v_QueryDelete": 11, "v_ExportREDCap": 8,
    }
    for name, fn in views.VIEWS.items():
        df = fn(log)
        assert len(df.columns) == expected[name], name
        assert df.columns[:3] == ["Timestamp", "User", "SessionId"]
        assert df.columns[-5:] == ["RequestId", "ActionId", "ActionName", "RequestPath", "SourceContext"]


def test_repeated_stages_multiply_rows(spark):
    from tests.golden import GOLDEN_LOG

    lines = GOLDEN_LOG.splitlines()
    extra = [line for line in lines if "CTE SqlStatement" in line or "FullCount cohort retrieved" in line]
    log = ingest_records(golden_records(spark, "\n".join(lines + extra)))
    assert views.count_query(log).count() == 4


def test_missing_compile_drops_the_request_but_not_its_detail(spark):
    from tests.golden import GOLDEN_LOG

    lines = [line for line in GOLDEN_LOG.splitlines() if "CTE SqlStatement" not in line]
    log = ingest_records(golden_records(spark, "\n".join(lines)))
    assert views.count_query(log).count() == 0
    assert views.count_query_detail(log).count() == 2


def test_unfinished_request_is_a_success_without_end(spark):
    from tests.golden import GOLDEN_LOG

    lines = [
        line for line in GOLDEN_LOG.splitlines()
        if "FullCount cohort retrieved" not in line and "Failed to execute query" not in line
    ]
    r = views.count_query(ingest_records(golden_records(spark, "\n".join(lines)))).collect()[0]
    assert r.Success is True and r.QueryEndTime is None and r.QueryExecutionTimeInSeconds is None


def test_outcomes_hold_rows_of_every_view(log):
    rows = {r["view_name"]: r for r in views.view_outcomes(log).collect()}
    assert set(rows) == set(views.VIEWS)
    count, search = rows["v_CountQuery"], rows["v_ConceptSearch"]
    assert (count["RequestId"], count["Success"], count["amount"]) == ("r1", False, 46)
    assert (search["Success"], search["duration"], search["amount"]) == (None, None, 3)
