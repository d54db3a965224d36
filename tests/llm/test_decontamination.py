"""Benchmark items that are short or written without spaces; all texts are made up for the tests."""

from usagelens.llm import decontamination


def test_short_items_and_items_without_spaces_are_found(spark):
    docs = [(1, "前面的话。水在多少度时沸腾？后面的话。"), (2, "ก่อน น้ำเดือดที่กี่องศา หลัง"), (3, "It was Mount Kea, they said."), (4, "Mount of Kea")]
    items = [(1, "水在多少度时沸腾？"), (2, "น้ำเดือดที่กี่องศา"), (3, "mount kea"), (4, ""), (5, None), (6, "沸腾")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["item_shingles"] > 0) for r in decontamination.held_items(docs, items).collect()}
    assert found == {(1, 1, True), (2, 2, True), (3, 3, False), (1, 6, False)}
    assert {r["doc_id"] for r in decontamination.without_benchmark(docs, items).collect()} == {3, 4}
