"""Finding benchmark items inside documents, with DataFrame operations only.

Items are short and documents long, so their Jaccard similarity is small even where a document
holds a whole item.  The search is therefore for containment: an item is sketched by its
smallest shingle hashes, and a document that holds enough of the item must hold one of them.
Items are partitioned by size, and the sketch length of each size class is the least that
leaves no containing document out.  Candidates are then verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.storage import documents, stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BROADCAST_SKETCH_ROWS = 2_000_000


# Scripts that put no spaces between words.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces between words, each character."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _exploded(rows: DataFrame, key: str, text: str) -> DataFrame:
    """One row (key, shingle hash) for each run of words."""
    zipped = rows.select(key, _words(F.col(text)).alias("_words")).where(F.size("_words") >= SHINGLE_WORDS)
    parts = [F.slice("_words", i + 1, F.size("_words") - (SHINGLE_WORDS - 1)).alias(f"w{i}") for i in range(SHINGLE_WORDS)]
    runs = zipped.select(key, *parts).select(key, F.inline(F.arrays_zip(*(f"w{i}" for i in range(SHINGLE_WORDS)))))
    return runs.select(key, F.xxhash64(*(f"w{i}" for i in range(SHINGLE_WORDS))).alias("hash"))


def item_sketches(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(item_id, hash): the smallest shingle hashes of each item, as many as its size class needs.

    A document holding the share ``containment`` of n shingles misses at most
    (1 - containment) * n of them, so one more than that many always include a shared one.
    """
    hashes = _exploded(items, "item_id", "text").groupBy("item_id").agg(F.array_sort(F.collect_set("hash")).alias("h"))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("h"))) + 1) - 1
    length = (F.floor(F.lit(1 - containment) * largest + 1e-9) + 1).cast("int")
    return hashes.select("item_id", F.explode(F.slice("h", F.lit(1), length)).alias("hash"))


def _shingles(rows: DataFrame, text: str) -> DataFrame:
    """Add ``shingles``, the distinct runs of words as texts."""
    parts = [F.slice("_words", i + 1, F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.lit(0))) for i in range(SHINGLE_WORDS)]
    zipped = rows.withColumn("_words", _words(F.col(text))).withColumn("_runs", F.arrays_zip(*parts))
    named = F.transform("_runs", lambda r: F.concat_ws(" ", *(r[str(i)] for i in range(SHINGLE_WORDS))))
    return zipped.withColumn("shingles", F.array_distinct(named)).drop("_words", "_runs")


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs (doc_id, item_id) where the document holds at least ``containment`` of the item's shingles.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Words are lower-case runs of
    letters and digits, or single characters in scripts without spaces between words; shingles
    are five neighbouring words.  Items of fewer than five words say too little to convict a
    document and match nothing here (see ``short_items``), as do NULL and empty texts and NULL ids.  Rows that repeat an id are judged alone and the best one counts.
    """
    items = items.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    sketches = stored(item_sketches(items, containment), "benchmark-sketches")
    # 16 bytes a row; a larger benchmark is joined by an exchange on the hash.
    small = sketches.count() <= BROADCAST_SKETCH_ROWS
    pairs = (
        _exploded(docs, "doc_id", "text")
        .join(F.broadcast(sketches) if small else sketches, "hash")
        .select("doc_id", "item_id")
        .distinct()
    )
    pairs = stored(pairs, "benchmark-candidates")
    suspects = _shingles(docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"), "text")
    wanted = _shingles(items, "text").select("item_id", F.col("shingles").alias("item"))
    shared = (
        pairs.join(wanted, "item_id")
        .join(suspects.select("doc_id", "shingles"), "doc_id")
        .select("doc_id", "item_id", F.size("item").alias("item_shingles"), F.size(F.array_intersect("item", "shingles")).alias("shared"))
        .where(F.col("shared") >= F.lit(containment) * F.col("item_shingles") - 1e-9)
    )
    best = shared.groupBy("doc_id", "item_id").agg(F.max(F.struct(F.col("shared") / F.col("item_shingles"), "shared", "item_shingles")).alias("b"))
    return best.select("doc_id", "item_id", F.col("b.shared").alias("shared"), F.col("b.item_shingles").alias("item_shingles"), F.col("b.col1").alias("containment"))


def short_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Pairs like those of ``contained_items`` for items of one to four words, held word for word.

    Such an item has no shingle, so item_shingles and shared are 0.  None if no item is short.
    """
    items = items.where(F.col("item_id").isNotNull()).select("item_id", _words(F.col("text")).alias("_words"))
    items = items.where(F.size("_words").between(1, SHINGLE_WORDS - 1))
    sizes = [row[0] for row in items.select(F.size("_words")).distinct().collect()]
    if not sizes:
        return None
    wanted = items.select("item_id", F.array_join("_words", " ").alias("run"))
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_SKETCH_ROWS else wanted
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", _words(F.col("text")).alias("_words"))

    def runs(size: int) -> Column:
        parts = [F.slice("_words", i + 1, F.greatest(F.size("_words") - (size - 1), F.lit(0))) for i in range(size)]
        return F.transform(F.arrays_zip(*parts), lambda r: F.concat_ws(" ", *(r[str(i)] for i in range(size))))

    held = texts.select("doc_id", F.explode(F.array_distinct(F.concat(*map(runs, sizes)))).alias("run")).join(wanted, "run")
    none = F.lit(0)
    return held.select("doc_id", "item_id", none.alias("shared"), none.alias("item_shingles"), F.lit(1.0).alias("containment")).distinct()


def held_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of a document and an item that it holds; items of fewer than five words have no item_shingles."""
    pairs, short = contained_items(docs, items), short_items(docs, items)
    return pairs if short is None else pairs.unionByName(short)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return held_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_benchmark(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    held = contained_items(docs, items, containment).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)
