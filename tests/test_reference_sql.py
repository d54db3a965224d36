"""Queries compared with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from usagelens import jobs
from usagelens.plans.sql import reference_queries

TABLES = ("usage_log", "log_files", "loaded_files")


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf01}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_query_matches_reference_sql(spark, sf01, duck, name):
    ref = Counter(tuple(_norm(v) for v in row) for row in duck.execute(reference_queries()[name]).fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, sf01).collect())
    assert got == ref
