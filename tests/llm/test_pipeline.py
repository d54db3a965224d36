"""The corpus pipeline on documents made up for the tests, some of which share an id."""

import random

import corpus_pipeline

DDL = "doc_id long, text string, lang string, source string, n_chars int"


def prose(draw, words):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DDL).repartition(3)


def texts(found):
    return sorted((r["doc_id"] or -1, r["text"] or "") for r in found.collect())


def test_repeated_ids_neither_keep_copies_nor_lose_other_texts(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (5, f"{text} more"), (5, "a text that no other document comes near to"), (7, "one of a kind")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [rows[0], rows[3], rows[4]]


def test_near_duplicates_judge_rows_and_not_ids(spark):
    draw = random.Random(1)
    one, other, clean = prose(draw, 80), prose(draw, 60), prose(draw, 70)
    rows = [(1, one), (1, one), (2, one), (2, clean), (None, other), (5, other), (6, None), (6, None)]
    found = texts(corpus_pipeline.distinct_documents(spark, frame(spark, rows), ""))
    assert found == sorted([(1, one), (2, clean), (-1, other), (6, "")])


def test_repeated_passages_judge_rows_and_keep_replacement_characters(spark):
    draw = random.Random(2)
    passage, clean = prose(draw, 40), prose(draw, 60) + " � end"
    tail = prose(draw, 30)
    rows = [(1, passage), (2, clean), (2, f"� {passage}é{tail}"), (3, "é" + passage[1:] + " �" + prose(draw, 5))]
    found = texts(corpus_pipeline.unrepeated_texts(spark, frame(spark, rows), ""))
    assert (1, passage) in found and (2, clean) in found
    assert any(t.startswith("�") and t.endswith(f"é{tail}") and len(t) < 20 + len(tail) for i, t in found if i == 2)
    assert any("�" in t for i, t in found if i == 3)


def test_benchmark_items_drop_rows_and_not_ids(spark, workdir):
    draw = random.Random(3)
    item, clean = prose(draw, 12), prose(draw, 50)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    rows = [(1, clean), (1, f"{prose(draw, 20)} {item} {prose(draw, 20)}"), (2, None)]
    assert texts(corpus_pipeline.clean_documents(spark, frame(spark, rows), workdir)) == [(1, clean), (2, "")]


def test_all_stages_on_few_documents(spark, workdir):
    draw = random.Random(4)
    item = prose(draw, 12)
    good = [(i, prose(draw, 60)) for i in range(40)]
    junk = [(100 + i, prose(draw, 5) + " #$% !!" * 30) for i in range(40)]
    copies = [(200, good[0][1]), (201, f"{good[1][1]} {item}")]
    docs = frame(spark, good + junk + copies)
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id < 100) quality")
    labels.write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, workdir).collect()}
    assert kept <= {i for i, _ in good} and len(kept) > 35
