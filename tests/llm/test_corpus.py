"""Corpus operators against brute force, on texts made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from usagelens.llm import decontamination, language, licences, likelihood, near_duplicates
from usagelens.llm import neighbours, quality, repeats, sharding

DDL = "doc_id long, text string, lang string, source string, kept int"
WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def sentence(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Plain texts, exact and near copies, a shared passage, and odd rows."""
    draw = random.Random(5)
    texts = [sentence(draw, draw.randint(5, 150)) for _ in range(60)]
    long = texts[3] + " " + sentence(draw, 100)
    near = long.split()
    near[50] = "changed"
    passage = sentence(draw, 40)
    texts += [long, " ".join(near), long, long.upper(), texts[7], f"{texts[8]}\n{passage}\n{texts[9]}", f"x {passage}"]
    texts += [None, "", "  \n", "one two", "one two", "é" * 300, "ab " * 200, sentence(draw, 9000)]
    return [(i * 3 % 97, t, "en", None, i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DDL).repartition(3)


def test_repeated_passages_equal_a_scan_of_all_windows(docs, corpus):
    seen, expected = set(), {}
    for key, text, *_ in sorted(corpus, key=lambda r: r[0]):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for p in range(len(raw) - 99):
            if raw[p : p + 100] in seen:
                covered[p : p + 100] = b"\1" * 100
            seen.add(raw[p : p + 100])
        expected[key] = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
    found = repeats.without_repeats(docs)
    assert found.columns == [*(c for c in docs.columns if c != "kept"), "kept", "n_removed", "n_spans"]
    assert {r["doc_id"]: bytes(r["kept"]) for r in found.collect()} == expected


def test_near_duplicate_groups_equal_all_pairs(docs, corpus):
    sets = {}
    for key, text, *_ in corpus:
        words = WORDS.findall((text or "").encode().lower())
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.similar_groups(docs).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}


def test_benchmark_items_are_found_inside_long_texts(spark, docs, corpus):
    text = next(t for _, t, *_ in corpus if t and "\n" in t.strip())
    items = [(1, text.split("\n")[1].upper()), (2, None), (3, "one two"), (4, "quite another text than all of these here")]
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    holders = {k for k, t, *_ in corpus if t and text.split("\n")[1] in t}
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, 1) for k in holders}


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    table = draw.normal(size=(300, 16))
    table[100:180] = table[5]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(table)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (None, rows[0][1])]
    frame = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = neighbours.nearest_vectors(frame.where("id % 20 = 0"), frame, 5).collect()
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    for q in range(0, 300, 20):
        score = np.round(unit @ unit[q], 12)
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == want


def test_base_score_equals_word_counts_and_the_trie_is_a_distribution(docs, corpus):
    lower = lambda t: [*WORDS.findall((t or "").encode().lower()), None]
    count = Counter(w for k, t, *_ in corpus if k % 2 for w in lower(t))
    total = sum(count.values())
    for r in likelihood.score_texts(docs, F.col("doc_id") % 2 == 1).collect():
        words = lower(r["text"])
        assert r["n_tokens"] == len(words) and r["train_tokens"] == total
        assert r["base_score"] == pytest.approx(sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in words))
    grams = np.array([0x616263646561, 0x616263646562, 0x787878646561, 0x000000000061], np.uint64)
    trie = likelihood.ContextTrie(np.sort(grams), np.array([1, 3, 2, 1]))
    for context in (0x6162636465, 0x7A7A7A6465, 0x7A7A7A7A7A):
        following = (np.uint64(context) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert (10 ** trie.costs(following)).sum() == pytest.approx(1)


def test_score_counts_every_byte_sequence_however_few_are_looked_up_in_the_tasks(docs, corpus, monkeypatch):
    def grams(text):
        raw = bytes(5) + (text or "").encode().lower() + bytes(1)
        return np.array([int.from_bytes(raw[i : i + 6], "big") for i in range(len(raw) - 5)], np.uint64)

    trie = likelihood.ContextTrie(*np.unique(np.concatenate([grams(t) for k, t, *_ in corpus if k % 2]), return_counts=True))
    expected = {k: trie.costs(grams(t)).sum() for k, t, *_ in corpus}
    monkeypatch.setattr(likelihood, "_GROUPED_ENTRIES", 50)
    for name in ("TRIE_NODES", "FREQUENT_GRAMS"):
        monkeypatch.setattr(likelihood, name, 100, raising=False)
    scores = likelihood.score_texts(docs, F.col("doc_id") % 2 == 1).select("doc_id", "score").collect()
    assert {r["doc_id"]: r["score"] for r in scores} == pytest.approx(expected)


def test_shards_are_exact_and_do_not_depend_on_partitions(docs):
    found = [sharding.uniform_shards(d, F.col("doc_id"), 8, block_rows=10).collect() for d in (docs, docs.repartition(7))]
    places = [{(r["doc_id"], r["shard"], r["slot"]) for r in rows} for rows in found]
    assert places[0] == places[1]
    sizes = Counter(r["shard"] for r in found[0])
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(s, i) for s, n in sizes.items() for i in range(n)} == {(s, i) for _, s, i in places[0]}


def test_licences_are_named_by_their_most_specific_rule(spark):
    texts = [
        "Some text.\nReleased under the MIT License.\nMore text.",
        "Licensed under the Apache License, Version 2.0. You may not use this file except in compliance with the"
        " License. You may obtain a copy of the License at",
        "This licence is unknown. All rights reserved.",
        "Nothing to see",
        None,
        "",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["licences"], r["unknown_sentences"]) for r in licences.scan_licences(rows).collect()}
    assert found == {0: (["MIT"], 0), 1: (["Apache-2.0"], 0), 2: (["All-Rights-Reserved"], 1)}


def test_classifiers_on_held_out_texts(spark):
    draw = random.Random(2)
    kinds = {"en": "thewrds", "de": "schungb", "fr": "éauxleq"}
    rows = [(i, sentence(draw, 30, kinds[c]), c) for i, c in enumerate(list(kinds) * 40)] + [(900, None, None), (901, "12 !", "en")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language(texts.where("doc_id % 4 != 2"))
    told = {r["doc_id"]: r["t"]["language"] for r in texts.select("doc_id", language.language_of(model, "text").alias("t")).collect()}
    assert told.pop(900) == told.pop(901) == "und"
    assert all(told[i] == c for i, _, c in rows if i in told)

    rows = [(i, sentence(draw, 40) + (" #$% !!" * 20 if i % 3 == 0 else "")) for i in range(150)] + [(900, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.where("doc_id < 100").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    score = texts.select("doc_id", quality.quality_score(quality.fit_quality(texts, labels), "text").alias("s")).collect()
    assert all((r["s"] >= 0.3) == (r["doc_id"] % 3 != 0) for r in score if r["doc_id"] < 900)
    assert all(0 <= r["s"] <= 1 for r in score)


def test_profiles_never_overstate_how_far_sets_are_apart():
    draw = np.random.default_rng(5)
    universe = draw.integers(0, 1 << 51, 6000, dtype=np.uint64)
    for small, large in ((3, 5000), (900, 1000), (4000, 4000), (0, 40)):
        sets = [np.unique(draw.choice(universe, n)) for n in (small, large)]
        owner = np.repeat([0, 1], [len(s) for s in sets])
        profile = near_duplicates._profiles(owner, np.concatenate(sets), np.array([len(s) for s in sets]))
        counts = [np.frombuffer(p.as_buffer(), np.uint8).astype(int) for p in profile]
        folded = [c.reshape(-1, min(map(len, counts))).sum(axis=0) for c in counts]
        assert np.abs(folded[0] - folded[1]).sum() <= len(np.setxor1d(*sets))


def test_a_machine_separates_what_can_be_separated():
    draw = np.random.default_rng(6)
    features = draw.random((80, 12))
    label = np.where(features[:, 3] > features[:, 7], 1.0, -1.0)
    features[:, 3] += 0.3 * label
    weights, bias = language.separate(features, label)
    assert (np.sign(features @ weights + bias) == label).all()
    same, _ = language.separate(np.ones((4, 3)), np.array([1.0, -1.0, 1.0, -1.0]))
    assert np.isfinite(same).all()
