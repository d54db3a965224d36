import random

from pyspark.sql import functions as F

from usagelens.llm import near_duplicates


def test_pairs_to_check_grow_with_the_copies_and_not_their_square(spark, monkeypatch):
    """Made-up edited copies of one text: many differ too much from each other, but none from the text."""
    draw = random.Random(3)
    text = [f"word{i}" for i in range(150)]
    rows = [(0, " ".join(text))]
    for key in range(1, 401):
        words = list(text)
        for place in draw.sample(range(5, 145), 3):
            words[place] = f"new{key}x{place}"
        rows.append((key, " ".join(words)))

    pairs = []
    store = near_duplicates.stored

    def counted(frame, job):
        out = store(frame, job)
        if job == "ngram-candidates" and "a" in out.columns:
            pairs.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "stored", counted)
    # Profiles would drop many pairs, but only after these were made.
    monkeypatch.setattr(near_duplicates, "_apart", lambda one, other: F.lit(0))
    found = near_duplicates.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == 401
    assert len(pairs) == 2 and sum(pairs) < 30 * len(rows), pairs
