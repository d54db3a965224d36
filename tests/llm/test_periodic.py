"""Periodic runs against a comparison of all periods, on word sequences made up for the tests."""

import random

from usagelens.llm.periodic import run_report, word_runs


def all_runs(words, least):
    """Every maximal run (start, length, smallest period), by trying each period."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 3 * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def repetitive(draw):
    """Words in which passages repeat, also inside passages that repeat themselves."""
    words = [draw.choice("ab") for _ in range(draw.randint(1, 12))]
    while len(words) < 150:
        words = words * draw.randint(1, 5) + [draw.choice("abcdé") for _ in range(draw.randint(0, 6))]
    return words[draw.randint(0, 40) : 500]


def test_runs_equal_a_comparison_of_all_periods(spark):
    draw = random.Random(3)
    texts = ["\n ".join(repetitive(draw)) for _ in range(150)]
    # Neighbouring texts that go on with each other's period, a long period, and odd texts.
    texts += ["a b " * 20, "a b " * 20, " ".join(map(str, range(700))) + " " + " ".join(map(str, range(700))) * 3, None, "", " \t", "x", "x " * 23]
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(2)
    for row in rows.select("text", word_runs("text").alias("f")).collect():
        words = (row["text"] or "").split()
        expected = all_runs(words, 24)
        assert [tuple(r) for r in row["f"]["runs"]] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["f"]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_the_report_names_the_run_of_most_periods(spark):
    text = "a b c d e f g h i " * 3 + "- " + "x y " * 12 + "- " + "v w " * 12
    rows = {r["doc_id"]: r for r in run_report(spark.createDataFrame([(1, text), (2, "z"), (2, None)], "doc_id long, text string")).collect()}
    assert tuple(rows[1])[1:6] == (3, 28, 24, 2, 12000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2]["runs_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of no bytes


def test_no_rows_give_no_runs(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
