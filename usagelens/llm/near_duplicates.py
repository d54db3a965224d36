"""Near-duplicate texts: a set similarity join on word n-grams.

Two sets can only reach a Jaccard similarity if they share one of their first few n-grams in a
common order.  With the rarest n-grams first these prefixes seldom meet by chance.  Texts whose
prefixes meet are held against the sizes of their sets, the places where they met, and a
profile of the whole sets; the remaining pairs are verified on the sets themselves, once each.

Texts with equal sets form a class and are joined as one.  What is wanted are groups of linked
texts, so links are first sought between neighbours in each list of a shared n-gram, and with the
text that the others of the list seem to be edited from.  Then only pairs across the groups found so
far are left to check, and a large group of copies never has all its pairs formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from usagelens.llm.bytetext import Hashes, Slice, mix, slices, words
from usagelens.llm.storage import documents, most_frequent, stored
from usagelens.operators.components import connected_components

NGRAM_WORDS = 5
#: Similarity as a fraction, so that sizes are compared in whole numbers.
SIMILAR, OF = 4, 5
FREQUENT_NGRAMS = 1_000_000
#: A profile counts the n-grams of a set in a power of two of bins, this many at least and more for larger sets.
LEAST_BINS = 64
NGRAMS_PER_BIN = 2
NEIGHBOURS = (1, 2, 3)
SEEN_BEFORE = 4
_HELD_NGRAMS = 2_000_000
BROADCAST_IDS = 1_000_000  # of 16 bytes
_BITS = np.uint64(51)
_FACTORS = mix(np.arange(100, 100 + NGRAM_WORDS, dtype=np.uint64)) | np.uint64(1)


def ngrams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as numbers in ascending order: text of each, and n-gram.

    A text of fewer words than an n-gram has is one n-gram; one without words has none.
    """
    starts, ends, first = words(part)
    word = np.append(Hashes(part.data, fold_case=True).of(starts, ends), np.zeros(NGRAM_WORDS, np.uint64))
    n, count = len(starts), np.diff(first)
    owner = np.repeat(np.arange(len(count)), count)
    left = np.repeat(first[1:], count) - np.arange(n)  # words from here to the end of the text
    value = np.zeros(n, np.uint64)
    for i in range(NGRAM_WORDS):
        value += np.where(left > i, word[i : n + i], np.uint64(0)) * _FACTORS[i]
    whole = (left >= NGRAM_WORDS) | ((left == count[owner]) if n else left > 0)
    value = mix(value[whole]) >> (np.uint64(64) - _BITS)
    return _sorted(owner[whole], value, np.unique)


def _sorted(owner: np.ndarray, value: np.ndarray, by) -> tuple[np.ndarray, np.ndarray]:
    """Sort by text, then by value: the text's number stands above the value, so ``by`` sorts one array."""
    bits = _BITS + np.uint64(1)
    both = by((owner.astype(np.uint64) << bits) | value)
    return (both >> bits).astype(np.int64), both & ((np.uint64(1) << bits) - np.uint64(1))


def rarest_first(owner: np.ndarray, value: np.ndarray, frequent: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the n-grams of each text in an order that all texts share: frequent ones last, by their rank.

    ``frequent`` is sorted; ``ranks`` are higher for n-grams that are more frequent.
    """
    if not len(frequent):
        return owner, value
    at = np.minimum(np.searchsorted(frequent, value), len(frequent) - 1)
    return _sorted(owner, np.where(frequent[at] == value, (np.uint64(1) << _BITS) | ranks[at], value), np.sort)


def _classes(owner: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a number that equal sets share."""
    size = np.bincount(owner, minlength=texts)
    edges = np.concatenate([[0], np.cumsum(size)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value + np.uint64(1)))])
    return size, mix(sums[edges[1:]] - sums[edges[:-1]] + size.astype(np.uint64)).view(np.int64)


def _profiles(owner: np.ndarray, value: np.ndarray, size: np.ndarray) -> pa.Array:
    """The profile of each text's set: how many n-grams fall to each bin, as bytes."""
    bins = np.maximum(LEAST_BINS, 1 << np.ceil(np.log2(np.maximum(size / NGRAMS_PER_BIN, 1))).astype(np.int64))
    edges = np.concatenate([[0], np.cumsum(bins)])
    place = edges[owner] + (value.astype(np.int64) & (bins[owner] - 1))
    counts = np.minimum(np.bincount(place, minlength=edges[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(counts)])


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text (id, size, class, profile) and one for each n-gram that several neighbouring texts share."""
    names = ["id", "size", "class", "profile", "ngram", "n"]
    held: list[np.ndarray] = []

    def shared() -> pa.RecordBatch:
        ngram = np.concatenate(held)
        held.clear()
        ngram.sort()
        # Most n-grams stand alone and are dropped before anything is counted.
        same = np.zeros(len(ngram) + 1, bool)
        same[1:-1] = ngram[1:] == ngram[:-1]
        ngram, n = np.unique(ngram[same[1:] | same[:-1]].view(np.int64), return_counts=True)
        gone = [pa.nulls(len(n), kind) for kind in (*[pa.int64()] * 3, pa.binary())]
        return pa.RecordBatch.from_arrays([*gone, pa.array(ngram), pa.array(n)], names)

    for batch in batches:
        for part in slices(batch.column(1)):
            owner, value = ngrams(part)
            texts = len(part.sizes)
            size, group = _classes(owner, value, texts)
            ids = batch.column(0).slice(part.rows.start, texts)
            empty = [pa.nulls(texts, pa.int64())] * 2
            columns = [ids, pa.array(size), pa.array(group), _profiles(owner, value, size), *empty]
            yield pa.RecordBatch.from_arrays(columns, names)
            held.append(value)
            if sum(map(len, held)) > _HELD_NGRAMS:
                yield shared()
        if held:
            yield shared()


def _prefixes(frequent):
    """The prefix of each class: n-gram, class, size and place in the order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                texts = len(part.sizes)
                owner, value = ngrams(part)
                size, group = _classes(owner, value, texts)
                once = np.zeros(texts, bool)
                once[np.unique(group, return_index=True)[1]] = True
                first = once[owner]
                owner, value = rarest_first(owner[first], value[first], *frequent.value)
                size = np.where(once, size, 0)
                place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
                length = size - (size * SIMILAR + OF - 1) // OF + 1
                keep = place < length[owner]
                owner, place = owner[keep], place[keep]
                columns = [value[keep].view(np.int64), group[owner], size[owner].astype(np.int32), place.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["ngram", "class", "size", "place"])

    return rows


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            owner, value = ngrams(part)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(part.sizes)))]).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.rows.start, len(sets)), sets], ["class", "ngrams"])


@F.arrow_udf(LongType())
def _apart(one: pa.Array, other: pa.Array) -> pa.Array:
    """A lower bound of how many n-grams two sets do not share, from their profiles.

    The finer of two profiles is folded to the bins of the coarser one.
    """
    apart = np.empty(len(one), np.int64)
    for i, pair in enumerate(zip(one, other, strict=True)):
        counts = [np.frombuffer(x.as_buffer(), np.uint8).astype(np.int64) for x in pair]
        bins = min(map(len, counts))
        x, y = (c.reshape(-1, bins).sum(axis=0) for c in counts)
        apart[i] = np.abs(x - y).sum()
    return pa.array(apart)


def _shared_least(a, b):
    """How many n-grams two sets of these sizes must share at least."""
    return F.ceil((a + b) * SIMILAR / (SIMILAR + OF))


def similar_groups(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row with a key.

    Rows are linked if their sets of five-word n-grams have a Jaccard similarity of 0.8 or
    more; component_id is the least key that can be reached by links.  Words are runs of bytes
    other than ASCII white space, with A to Z in lower case.  A text of fewer than five words
    is one n-gram.  NULL, empty and blank texts have none and are linked with nothing.  Rows
    without a key are left out; rows that share a key give a row each.
    """
    spark = rows.sparkSession
    texts = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    summary = stored(
        texts.mapInArrow(_summaries, "id long, size long, class long, profile binary, ngram long, n long"), "ngram-summaries"
    )
    members = summary.where(F.col("id").isNotNull())
    # The order decides only how many candidates there are, so the most frequent n-grams are enough to know.
    common = summary.where(F.col("ngram").isNotNull()).groupBy(F.col("ngram").alias("key")).agg(F.sum("n").alias("n"))
    ngram, n = most_frequent(common, FREQUENT_NGRAMS)
    rank = np.empty(len(n), np.uint64)
    rank[np.lexsort((ngram, n))] = np.arange(len(n))
    frequent = spark.sparkContext.broadcast((ngram, rank))

    prefixes = texts.select("text").mapInArrow(_prefixes(frequent), "ngram long, class long, size int, place int")
    # Two similar sets first meet early in the smaller one, so a list keeps only classes that have such a partner in
    # it.  Most n-grams end here.
    same = Window.partitionBy("ngram").orderBy("size", "class")
    early = F.when(F.col("size") - F.col("place") >= _shared_least(F.col("size"), F.col("size")), F.struct("class", "size"))
    # Dealt before the columns that only serve this choice are added, so that these do not travel.
    lists = prefixes.repartition("ngram").withColumns(
        {
            "_smaller": F.last(early, ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, -1)),
            "_larger": F.when(early.isNotNull(), F.lead(F.struct("class", "size")).over(same)),
        }
    )
    after = (F.col("_smaller.class") != F.col("class")) & (OF * F.col("_smaller.size") >= SIMILAR * F.col("size"))
    ahead = (F.col("_larger.class") != F.col("class")) & (OF * F.col("size") >= SIMILAR * F.col("_larger.size"))
    lists = stored(lists.where(after | ahead).drop("_smaller", "_larger").distinct(), "ngram-lists")

    classes = members.where("size > 0").groupBy("class").agg(F.min(F.struct("id", "size", "profile")).alias("_c"))
    classes = stored(classes.select("class", "_c.*"), "ngram-classes")

    def candidates(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of classes whose profiles allow a link, once each."""
        side = lambda x: classes.select(F.col("class").alias(x), F.col("size").alias(f"n{x}"), F.col("profile").alias(f"p{x}"))
        near = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
        least = _shared_least(F.col("na"), F.col("nb"))
        near = near.where(_apart("pa", "pb") <= F.col("na") + F.col("nb") - 2 * least)
        return stored(near.select("a", "b", "na", "nb"), "ngram-candidates")

    def verified(near: DataFrame) -> DataFrame:
        """The linked ones among candidates."""
        # Only texts with a candidate are read as sets.  While these are few, the other texts need not travel.
        ids = near.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "id"), "class")
        ids = stored(ids, "ngram-candidates")
        ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
        sets = texts.join(ids, "id").select("class", "text").mapInArrow(_sets, "class long, ngrams array<long>")
        sets = stored(sets, "ngram-sets")
        near = near.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
        shared = F.size(F.array_intersect("sa", "sb"))
        return near.where(OF * shared >= SIMILAR * (F.col("na") + F.col("nb") - shared)).select("a", "b")

    def possible(size_a, place_a, size_b, place_b):
        """Length and positional filter, the first set being the smaller one."""
        ahead = F.least(place_a, place_b) + F.least(size_a - place_a, size_b - place_b)
        return (OF * size_a >= SIMILAR * size_b) & (ahead >= _shared_least(size_a, size_b))

    def paired(one):
        """Each class of a list with another one of it, if the two can be similar."""
        smaller = (one["size"] < F.col("size")) | ((one["size"] == F.col("size")) & (one["place"] <= F.col("place")))
        entry = F.struct("place", "size", "class")
        a, b = F.when(smaller, one).otherwise(entry), F.when(smaller, entry).otherwise(one)
        fits = (one["class"] != F.col("class")) & possible(a["size"], a["place"], b["size"], b["place"])
        return F.when(fits, F.struct(F.least(one["class"], "class").alias("a"), F.greatest(one["class"], "class").alias("b")))

    # An edited copy has n-grams of its own, which come first in the order.  So the text that the copies of a list were made
    # from is the one that meets the list earliest.  It is the same in most lists of a group, and links copies that differ
    # too much from each other.
    in_list = Window.partitionBy("ngram")
    entry = F.struct("place", "size", "class")
    others = [F.min(entry).over(in_list), *(F.lag(entry, d).over(same) for d in NEIGHBOURS)]
    near = lists.select("*", F.array(*others).alias("_others")).select(F.transform("_others", paired).alias("p"))
    near = near.select(F.explode("p").alias("p")).where("p IS NOT NULL")
    neighbours = candidates(near.select("p.*"))
    links = stored(verified(neighbours), "ngram-links")
    groups = connected_components(links)

    # Now the pairs across groups that are not verified yet.  In each list the largest group is not paired with itself.
    grouped = lists.join(groups.toDF("class", "group"), "class", "left").withColumn("group", F.coalesce("group", "class"))
    # Texts of one template meet in hundreds of lists.  A pair that shares one of the n-grams just before is left to that list.
    in_order = Window.partitionBy("class").orderBy("place")
    grouped = grouped.withColumn("before", F.array_compact(F.array(*(F.lag("ngram", d).over(in_order) for d in range(1, SEEN_BEFORE + 1)))))
    # The lists are dealt by n-gram first, which serves the counts of groups within a list too.
    grouped = grouped.withColumn("_mixed", F.min("group").over(in_list) != F.max("group").over(in_list)).where("_mixed")
    grouped = grouped.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("ngram", "group")))
    grouped = grouped.withColumn("largest", F.max(F.struct("_n", "group")).over(in_list)["group"])
    mixed = stored(grouped.drop("_n", "_mixed"), "ngram-lists")
    x, y = mixed.where(F.col("group") != F.col("largest")).alias("x"), mixed.alias("y")
    across = x.join(
        y,
        (F.col("x.ngram") == F.col("y.ngram"))
        & (F.col("x.group") != F.col("y.group"))
        & ~F.arrays_overlap("x.before", "y.before")
        & (OF * F.least("x.size", "y.size") >= SIMILAR * F.greatest("x.size", "y.size"))
        # Where two sets first meet, all that they share is still to come.
        & (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) >= _shared_least(F.col("x.size"), F.col("y.size"))),
    ).select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))
    across = across.distinct().join(neighbours, ["a", "b"], "left_anti")
    # Classes go by the least key of their rows, so a component's least node is the least key of the whole group.
    keys = classes.select("class", "id")
    named = links.unionByName(verified(candidates(across))).join(keys.toDF("a", "ka"), "a").join(keys.toDF("b", "kb"), "b")
    groups = keys.join(connected_components(named.select("ka", "kb")).toDF("id", "component_id"), "id", "left")
    groups = groups.select("class", F.coalesce("component_id", "id").alias("component_id"))
    grouped = members.select("id", "size", F.when(F.col("size") > 0, F.col("class")).alias("class")).join(groups, "class", "left")
    return grouped.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(documents(spark, tables_dir))
