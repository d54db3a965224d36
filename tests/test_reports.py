"""Reports checked against brute-force computations in plain Python."""

import hashlib
import itertools
import re
import unicodedata
from datetime import datetime, timedelta

import pytest

from usagelens.plans import  requests, similarity, views
from usagelens.tables import usage_log


@pytest.fixture(scope="module")
def log(spark, sf01):
    return usage_log(spark, sf01).cache()


def _key(user):
    if user is None:
        return None
    k = user.strip().lower()
    return k or None


def test_slowest_count_queries_rank_with_ties(log):
    cq = views.count_query(log).where("QueryExecutionTimeInSeconds IS NOT NULL").collect()
    best = {}
    for r in cq:
        best[r.RequestId] = max(best.get(r.RequestId, r.QueryExecutionTimeInSeconds), r.QueryExecutionTimeInSeconds)
    values = sorted(best.values(), reverse=True)
    expected = {}
    for rid, v in best.items():
        rank = 1 + sum(1 for w in values if w > v)
        if rank <= 100:
            expected[rid] = rank
    got = {r.RequestId: r.rank for r in requests.slowest_count_queries(log).collect()}
    assert got == expected


def _fold(term):
    t = re.sub(r"\s+", " ", unicodedata.normalize("NFC", term).lower()).strip()
    return t or None


def test_near_duplicates_match_exact_jaccard(spark):
    # Made-up statements: two near copies, one distant statement.
    base = " ".join(f"w{i}" for i in range(60))
    edited = base.replace("w30", "w30x")
    other = " ".join(f"z{i}" for i in range(60))
    rows = [(f"r{i}", s) for i, s in enumerate([base, edited, other, base])]
    stmts = spark.createDataFrame(rows, "RequestId string, SqlStatement string").select("SqlStatement").distinct()
    hashes = similarity.shingle_hashes(stmts)
    assert hashes.count() > 0

    def sh(s):
        w = s.split()
        return {" ".join(w[i:i + 5]) for i in range(max(len(w) - 4, 1))}

    exact = len(sh(base) & sh(edited)) / len(sh(base) | sh(edited))
    assert exact >= 0.8
    log = _count_log(spark, [base, edited, other])
    got = similarity.near_duplicate_sql_statements(log).collect()
    assert len(got) == 1
    assert abs(got[0].similarity - exact) < 1e-9


def test_near_duplicates_of_one_template_are_all_found(spark):
    # Made-up statements of one template: they differ by one word, or by the length of their ends.
    template = "WITH w AS ( SELECT p FROM person AS s WHERE EXISTS ( SELECT 1 FROM fact WHERE s.p = fact.p AND code = {} ) AND s.note LIKE x ) SELECT p FROM w"
    statements = [template.format(f"D{i}") + " ORDER BY p LIMIT 10" * (i % 4) for i in range(40)]
    shingles = {s: {tuple(s.split()[i : i + 5]) for i in range(len(s.split()) - 4)} for s in statements}
    name = {s: hashlib.sha256(s.encode()).hexdigest() for s in statements}
    want = {}
    for a, b in itertools.combinations(sorted(statements, key=name.get), 2):
        similarity_ = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        if similarity_ >= 0.7:
            want[name[a], name[b]] = pytest.approx(similarity_)
    assert 0 < len(want) < 40 * 39 // 2
    got = similarity.near_duplicate_sql_statements(_count_log(spark, statements)).collect()
    assert len(got) == len(want)
    assert {(r.statement_a, r.statement_b): r.similarity for r in got} == want


def _count_log(spark, statements):
    """A minimal usage log with one finished count request per statement (made up)."""
    rows = []
    for i, sql in enumerate(statements):
        t = datetime(2024, 1, 1, 9, i)
        rows.append((f"s{i}", t, "FullCount starting. DTO:{@DTO}", "{}", f"q{i}"))
        rows.append((f"c{i}", t + timedelta(seconds=1), "CTE SqlStatement:{Sql}",
                     '{"Sql": %s}' % __import__("json").dumps(sql), f"q{i}"))
    df = spark.createDataFrame(rows, "Id string, Timestamp timestamp, MessageTemplate string, Properties string, RequestId string")
    for c in ["Level", "Renderings", "ActionId", "ActionName", "ConnectionId", "RequestPath", "SessionId",
              "SourceContext", "User"]:
        df = df.withColumn(c, df.Id.substr(0, 0).cast("string"))
    return df


_GUID = re.compile(r"^\{?([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})\}?$")


def _guid(value):
    if not isinstance(value, str):
        return None
    m = _GUID.match(value)
    if not m or (value.startswith("{") != value.endswith("}")):
        return None
    return m.group(1).lower()


def _items(payload):
    panels = (payload.get("DTO") or {}).get("Panels") if isinstance(payload.get("DTO"), dict) else None
    for p in panels if isinstance(panels, list) else []:
        subs = p.get("SubPanels") if isinstance(p, dict) else None
        for sp in subs if isinstance(subs, list) else []:
            items = sp.get("PanelItems") if isinstance(sp, dict) else None
            for it in items if isinstance(items, list) else []:
                if isinstance(it, dict) and isinstance(it.get("Resource"), dict):
                    yield it["Resource"].get("Id")
