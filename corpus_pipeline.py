"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but the last keep the
columns of the documents table: doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.decontamination import without_benchmark
from usagelens.llm.near_duplicates import similar_groups
from usagelens.llm.packing import pack_texts
from usagelens.llm.quality import PASS_SCORE, fit_quality, quality_score
from usagelens.llm.repeats import without_repeats
from usagelens.llm.storage import documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_score(model, "text") >= PASS_SCORE)


def by_row(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage``, which tells documents apart by doc_id, so that it judges each row by itself.

    Where ids repeat or are missing, rows are numbered in the order of their ids, and the numbers
    stand in for the ids while the stage works.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return stage(docs)
    rows = docs.orderBy("doc_id").withColumn("_own_id", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id())
    return stage(stored(rows, "numbered-rows")).withColumn("doc_id", F.col("_own_id")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the least id of each group of near-duplicates.

    Where ids repeat, equal rows count once and all others are judged by themselves.
    """

    def first_of_group(rows: DataFrame) -> DataFrame:
        others = similar_groups(rows).where(F.col("component_id") != F.col("doc_id")).select("doc_id")
        return rows.join(others, "doc_id", "left_anti").select(*rows.columns)

    unique = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return by_row(docs if unique else docs.distinct(), first_of_group)


def unrepeated_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that stand in an earlier document or earlier in the text.

    Every document stays, with what is left of its text; a character cut in two goes.
    """
    broken, stand_in = F.lit("\ufffd"), F.lit("\ufdd1")

    def cut(rows: DataFrame) -> DataFrame:
        # Halves of characters become U+FFFD and go.  Those that the text had before are kept by a stand-in of equal length.
        found = without_repeats(rows.withColumn("text", F.replace("text", broken, stand_in)))
        whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), broken, F.lit(""))
        found = found.withColumn("text", F.replace(F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")), stand_in, broken))
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return found.withColumn("n_chars", n_chars.cast(rows.schema["n_chars"].dataType)).select(*rows.columns)

    return by_row(docs, cut)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return by_row(docs, lambda rows: without_benchmark(rows, items))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the texts into token pieces and give each its place in a training sequence."""
    return pack_texts(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", unrepeated_texts),
    ("benchmark", clean_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing the result of each."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
