"""The audit trail, releases, differencing and search success, compared with plain loops over the audit views."""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from usagelens.operators.asof import latest_before
from usagelens.plans import disclosure, views
from usagelens.tables import usage_log


@pytest.fixture(scope="module")
def log(spark, sf01):
    return usage_log(spark, sf01)


@pytest.fixture(scope="module")
def rows(log):
    """The collected rows of each audit view."""
    return {view.__name__: view(log).collect() for view in views.VIEWS.values()}


def user_of(row):
    return (row["User"] or "").strip().lower() or None


def number(value):
    return int(value) if value is not None and str(value).lstrip("-").isdigit() else None


def test_latest_mark_before_each_row(spark):
    day = datetime(2024, 1, 1)
    at = lambda hours: day + timedelta(hours=hours)
    marks = spark.createDataFrame([("a", at(1), (1,)), ("a", at(30), (2,)), ("b", at(0), (3,)), (None, at(0), (4,))], "k string, t timestamp, v struct<n: int>")
    asked = [("a", at(0), None), ("a", at(1), 1), ("a", at(29), 1), ("a", at(30), 2), ("a", at(90), 2), ("b", at(200), 3), ("c", at(5), None)]
    asked += [(None, at(5), None), ("a", None, None), ("a", at(90), 2)]
    found = latest_before(spark.createDataFrame([x[:2] for x in asked], "k string, t timestamp"), marks, "k", "t", "v").collect()
    assert Counter((r["k"], r["t"], r["v"] and r["v"]["n"]) for r in found) == Counter(asked)


@pytest.mark.parametrize(("kept", "state"), [(1, "valid"), (3, "missing")])
def test_releases_carry_the_approval_in_force(log, rows, kept, state):
    # With only a third of the logins some releases have no approval.
    log = log.where(f"MessageTemplate NOT LIKE 'Created Access Token%' OR crc32(Id) % {kept} = 0")
    logins, expected = views.login(log).collect(), set()
    for kind, view, count in (("dataset", "dataset_query", "PatientCount"), ("demographics", "demographics_query", "ExportedCount")):
        for r in rows[view]:
            if not r["Success"] or not (r[count] or 0) > 0:
                continue
            before = [x for x in logins if r["SessionId"] and x["SessionId"] == r["SessionId"] and x["Timestamp"] and r["Timestamp"]]
            before = [x for x in before if x["Timestamp"] <= r["Timestamp"]]
            last = [x for x in before if x["Timestamp"] == max(y["Timestamp"] for y in before)]
            told = ("missing", None, None, None, None)
            if last:
                best = lambda c, of, group=last: of((x[c] for x in group if x[c] is not None), default=None)
                expires = best("DocExpirationDate", min)
                term = "undated" if expires is None else "expired" if expires < r["Timestamp"] else "valid"
                told = (term, any(x["IsIdentified"] for x in last), best("DocInstitution", max), best("DocTitle", max), expires)
            dataset = r["UniversalId"] if kind == "dataset" else None
            expected.add((kind, r["Timestamp"], user_of(r), r["SessionId"], r["RequestId"], dataset, r[count], *told))
    found = [tuple(r) for r in disclosure.disclosure_register(log.unionByName(log)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert state in {r[7] for r in found}


@pytest.mark.parametrize("limit", [10, 400])
def test_counts_that_single_out_a_few_patients(log, rows, limit):
    concepts, counts = {}, {}
    for r in rows["count_query_detail"]:
        if r["ConceptId"]:
            concepts.setdefault(r["RequestId"], set()).add(r["ConceptId"])
    for r in rows["count_query"]:
        patients = number(r["PatientCount"])
        if r["Success"] and patients is not None and r["Timestamp"] and user_of(r):
            at, most = counts.get((user_of(r), r["RequestId"]), (r["Timestamp"], patients))
            counts[user_of(r), r["RequestId"]] = (min(at, r["Timestamp"]), max(most, patients))
    expected = set()
    for (user, request), (at, patients) in counts.items():
        near = []
        for (other, earlier), (then, before) in counts.items():
            if other == user and then < at and 1 <= abs(before - patients) <= limit:
                a, b = concepts.get(request, set()), concepts.get(earlier, set())
                if len(a ^ b) == 1:
                    near.append(abs(before - patients))
        if near:
            expected.add((user, request, at, patients, min(near)))
    found = disclosure.differencing_risk_counts(log.unionByName(log), limit).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert expected or limit == 10
