"""Inner-product searches against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from usagelens.llm import meetings
from usagelens.llm.negatives import hard_negatives
from usagelens.llm.pivots import largest_products

DDL = "id long, vector array<double>, label int"


@pytest.fixture(scope="module")
def table():
    draw = np.random.default_rng(4)
    vectors = np.rint(draw.normal(size=(400, 12)) * 40 + draw.normal(size=12) * 30)
    vectors[100:180] = vectors[5]  # many equal rows
    vectors[200] = 0
    return vectors, draw.integers(0, 4, 400) * (draw.random(400) < 0.6)  # one label holds half of the rows


@pytest.fixture()
def rows(spark, table, monkeypatch):
    monkeypatch.setattr(meetings, "LEFT_ROWS", 9)
    monkeypatch.setattr(meetings, "RIGHT_ROWS", 70)
    good = [(i, [float(x) for x in v], int(label)) for i, (v, label) in enumerate(zip(*table, strict=True))]
    bad = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    odd = [(1000 + 20 * i, v, 1) for i, v in enumerate(bad)] + [(None, good[0][1], 1), good[3]]
    return spark.createDataFrame(good + odd, DDL).repartition(3)


def test_largest_products_equal_brute_force(rows, table):
    found = sorted(map(tuple, largest_products(rows.where("id % 20 = 0"), rows, 5).collect()))
    expected = []
    for query in range(0, 400, 20):
        score = table[0] @ table[0][query]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:5]
        expected += [(query, rank, i, score[i]) for rank, i in enumerate(best, 1)]
    assert found == expected


def test_hard_negatives_equal_brute_force(rows, table):
    found = sorted(map(tuple, hard_negatives(rows.where("id % 20 = 0"), rows).collect()))
    vectors, labels = table
    expected = []
    for anchor in range(0, 400, 20):
        score = vectors @ vectors[anchor]
        order = np.lexsort((np.arange(400), -score))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            near = (50 * score[positive] <= 100 * score) & (100 * score <= 95 * score[positive]) & (labels != labels[anchor])
            best = [i for i in order if near[i]][:3]
            expected += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(best, 1)]
    assert found == sorted(expected)


def test_few_or_no_rows(spark, rows):
    none = spark.createDataFrame([], DDL)
    assert largest_products(none, none, 5).count() == largest_products(rows, none, 5).count() == 0
    assert hard_negatives(none, rows).count() == hard_negatives(rows, none).count() == 0
    two = rows.where("id in (7, 8)")
    assert {(r["query_id"], r["vec_id"]) for r in largest_products(two, two, 5).collect()} == {(7, 8), (8, 7)}
