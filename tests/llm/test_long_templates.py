import random

from usagelens.llm import near_duplicates


def test_groups_of_long_texts_of_one_template_equal_all_pairs(spark):
    """Made-up texts that share most words, many of them just above or below the wanted similarity."""
    draw = random.Random(5)
    template = [f"word{draw.randrange(400)}" for _ in range(700)]
    rows = []
    for key in range(90):
        words = template[: draw.choice([560, 630, 700])]
        for _ in range(draw.randrange(5, 24)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(3000)}"
        rows.append((key, " ".join(words)))
    rows += [(100 + key, text) for key, text in rows[:20]]

    sets = {}
    for key, text in rows:
        words = text.split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert 10 < len(set(group.values())) < 80  # some are linked and some are not

    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.similar_groups(docs).collect()}
    assert found == {key: (len(sets[key]), group[key]) for key in sets}
