"""How likely texts are under a language model learned from other texts.

The model is prediction by partial matching: a trie of byte contexts of up to five bytes.  A
byte is predicted from the longest context that has been followed by it; each shorter context
costs an escape, and the bytes that the longer context already ruled out are excluded there.
A plain word-frequency score is reported beside it as a yardstick.

The whole trie need not fit anywhere.  Sequences that share the three bytes before their last
one are all that the longer contexts of any of them need, so the trie is built and asked one
such group at a time; only the counts of three-byte sequences, bounded by the alphabet, go to
every task.  That gives each sequence its price once, and texts add up prices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.bytetext import _LOWER, Hashes, Slice, slices, words
from usagelens.llm.storage import documents, most_frequent, stored

ORDER = 5
SHARED_LEVELS = 3
FREQUENT_GRAMS = 1 << 20
FREQUENT_WORDS = 1 << 17
_HELD_ENTRIES = 2_000_000
_GROUPED_ENTRIES = 500_000
_SLOT_BITS = 22


def _grams(part: Slice) -> np.ndarray:
    """For each byte of each text and one end per text, the byte with the ORDER bytes before it.

    Bytes are joined into one number, the newest last.  A text is preceded and ended by zero bytes.
    """
    n = len(part.sizes)
    place = np.arange(len(part.data)) + np.repeat(np.arange(n), part.sizes) * (ORDER + 1) + ORDER
    padded = np.zeros(len(part.data) + n * (ORDER + 1) + ORDER, np.uint8)
    padded[place] = _LOWER[part.data]
    out = np.zeros(len(padded) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        out <<= np.uint64(8)
        out |= padded[i : len(out) + i]
    # Windows that begin before a text's last byte but end in the next text's padding are no events.
    keep = np.ones(len(out), bool)
    keep[((part.offsets[1:] + np.arange(1, n + 1) * (ORDER + 1))[:, None] - np.arange(ORDER, 0, -1)).ravel()] = False
    return out[keep & (np.arange(len(out)) < len(part.data) + n * (ORDER + 1))]


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, int)
    return key[first], np.add.reduceat(count, first) if len(key) else count


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of byte sequences (kind 1), summed before they leave the task.

    ``n`` counts the texts to learn from.  Kind 2 counts the byte sequences of the other texts.
    """
    held: list[tuple[list, list]] = [([], []), ([], []), ([], [])]

    def flushed(kind: int) -> pa.RecordBatch:
        key, count = _merged(*held[kind])
        held[kind] = ([], [])
        columns = [pa.array(np.full(len(key), kind, np.int32)), pa.array(key.view(np.int64)), pa.array(count)]
        return pa.RecordBatch.from_arrays(columns, ["kind", "key", "n"])

    def add(kind: int, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        key, count = np.unique(keys, return_counts=True)
        held[kind][0].append(key)
        held[kind][1].append(count.astype(np.int64))
        if sum(map(len, held[kind][0])) > _HELD_ENTRIES:
            yield flushed(kind)

    for batch in batches:
        learns = batch.column(1)
        for part in slices(batch.column(0).filter(learns)):
            starts, ends, _ = words(part)
            yield from add(0, Hashes(part.data, fold_case=True).of(starts, ends))
            yield from add(1, _grams(part))
        for part in slices(batch.column(0).filter(pc.invert(learns))):
            yield from add(2, _grams(part))
    for kind in range(3):
        if held[kind][0]:
            yield flushed(kind)


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


class ContextTrie:
    """Counts of what followed each context of up to ORDER bytes, by context length.

    The levels of the shortest contexts can be given as ``shared``; ``grams`` then need only be
    all those that agree in the last bytes of their contexts, as many as there are such levels.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shared: Sequence[tuple] = ()) -> None:
        self.levels = list(shared)
        for order in range(len(shared), ORDER + 1):
            gram, n = _merged([grams & np.uint64((1 << (8 * (order + 1))) - 1)], [counts])
            contexts = gram >> np.uint64(8)
            first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(gram) else np.empty(0, int)
            total = np.add.reduceat(n, first) if len(gram) else n
            kinds = np.diff(np.append(first, len(gram)))
            excluded = np.zeros(len(first), np.int64)
            if order and len(gram):
                lower, lower_n = self.levels[-1][:2]
                at, _ = _found(lower, gram & np.uint64((1 << (8 * order)) - 1))
                excluded = np.add.reduceat(lower_n[at], first)
            self.levels.append((gram, n, contexts[first], total, kinds, excluded))
        gram, n, _, total, kinds, _ = self.levels[-1]
        self._top = np.log10(n / np.repeat(total + kinds, kinds)) if len(gram) else np.empty(0)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each sequence after the bytes before it."""
        at, seen = _found(self.levels[-1][0], grams)
        out = np.zeros(len(grams))
        out[seen] = self._top[at[seen]]
        rest = np.flatnonzero(~seen)
        out[rest] = self._escaped(grams[rest])
        return out

    def _escaped(self, grams: np.ndarray) -> np.ndarray:
        """The same, from the longest context down."""
        out = np.zeros(len(grams))
        open_ = np.arange(len(grams))
        # What the last known context excludes in the next shorter one: its kinds of bytes, and their count there.
        ruled_kinds, ruled_count = np.zeros(len(grams), np.int64), np.zeros(len(grams), np.int64)
        for order in range(ORDER, -1, -1):
            gram, n, contexts, total, kinds, excluded = self.levels[order]
            own = grams[open_] & np.uint64((1 << (8 * (order + 1))) - 1)
            c, known = _found(contexts, own >> np.uint64(8))
            g, hit = _found(gram, own)
            if not len(gram):
                continue
            left_count = total[c] - ruled_count[open_]
            left_kinds = kinds[c] - ruled_kinds[open_]
            useful = known & (left_kinds > 0)
            seen = useful & hit
            whole = np.maximum(left_count + left_kinds, 1)
            out[open_[seen]] += np.log10(n[g[seen]] / whole[seen])
            escaped = useful & ~hit
            out[open_[escaped]] += np.log10(left_kinds[escaped] / whole[escaped])
            ruled_kinds[open_[known]] = kinds[c[known]]
            ruled_count[open_[known]] = excluded[c[known]]
            open_ = open_[~seen]
        unseen = 256 - (self.levels[0][4][0] if len(self.levels[0][4]) else 0)
        out[open_] -= np.log10(max(unseen, 1))
        return out


@dataclass
class _Shared:
    """The counts of the shortest sequences; each process builds their levels once."""

    grams: np.ndarray
    counts: np.ndarray

    @cached_property
    def levels(self) -> list[tuple]:
        return ContextTrie(self.grams, self.counts).levels[:SHARED_LEVELS]


def _group(keys: np.ndarray) -> np.ndarray:
    """The last SHARED_LEVELS bytes of each sequence's context."""
    return (keys >> 8) & ((1 << (8 * SHARED_LEVELS)) - 1)


def _priced(batches: Iterator[pa.RecordBatch], shared: Sequence[tuple]) -> Iterator[pa.RecordBatch]:
    """Add its log10 probability to each byte sequence (key, n, uses); equal groups must be neighbours."""
    held: list[pa.RecordBatch] = []

    def flushed() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        held.clear()
        key, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(key[n > 0])
        cost = ContextTrie(key[n > 0][order], n[n > 0][order], shared).costs(key)
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(table["uses"].to_numpy()), pa.array(cost)], ["key", "n", "cost"])

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        group = _group(batch.column(0).to_numpy())
        cut = int(np.flatnonzero(group != group[-1])[-1]) + 1 if group[0] != group[-1] else 0
        if cut:
            held.append(batch.slice(0, cut))
        # All that is held now ends with a whole group, unless the batch only goes on with the last one.
        if (cut or group[0] != last) and sum(b.num_rows for b in held) > _GROUPED_ENTRIES:
            yield flushed()
        held.append(batch.slice(cut))
        last = group[-1]
    if held:
        yield flushed()


def gram_costs(counts: DataFrame) -> DataFrame:
    """(key, n, cost): the log10 probability of each byte sequence of ``counts`` (key, n, uses).

    ``n`` counts a sequence in the texts to learn from and can be 0; ``uses`` counts it in all
    texts and is returned as n.
    """
    short = F.col("key").bitwiseAND((1 << (8 * SHARED_LEVELS)) - 1)
    known = counts.where("n > 0").groupBy(short.alias("key")).agg(F.sum("n").alias("n")).toArrow()
    grams, n = known["key"].to_numpy().view(np.uint64), known["n"].to_numpy()
    order = np.argsort(grams)
    shared = counts.sparkSession.sparkContext.broadcast(_Shared(grams[order], n[order]))
    group = F.shiftright("key", 8).bitwiseAND((1 << (8 * SHARED_LEVELS)) - 1)
    grouped = counts.select("key", "n", "uses").repartition(group).sortWithinPartitions(group)
    return grouped.mapInArrow(lambda batches: _priced(batches, shared.value.levels), "key long, n long, cost double")


@dataclass
class _Frequent:
    """Values of frequent keys, in the order of the keys, that the tasks look up themselves."""

    keys: np.ndarray
    values: np.ndarray

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        slots[self._slot(self.keys)] = np.arange(len(self.keys))
        return slots

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def summed(self, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: the sum over its keys that are here, how many are here and how many not; and those not."""
        if not len(self.keys):
            return np.zeros(len(first) - 1), np.zeros(len(first) - 1, np.int64), np.diff(first), keys
        # Most keys are found in their slot at once; only those that share it with another are searched.
        at = self._slots[self._slot(keys)]
        near = self.keys[at] == keys
        rest = np.flatnonzero(~near)
        at[rest], near[rest] = _found(self.keys, keys[rest])
        n_near = _summed(near, first)
        return _summed(np.where(near, self.values[at], 0.0), first), n_near, np.diff(first) - n_near, keys[~near]


def _lists(sizes: np.ndarray, keys: np.ndarray) -> pa.Array:
    """One list for each text of the keys that its task could not look up."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.astype(np.uint64).view(np.int64)))


def _summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def score_texts(rows: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Add the likelihood of each text to ``rows``, learned from the rows where ``training`` holds.

    Added are n_tokens, n_known, train_tokens, base_score and score.  A NULL text is an empty
    one; it has one token, the end.  Letters A to Z read as lower-case ones.  ``score`` is the
    log10 probability of the bytes under the context trie of all training rows.
    ``base_score`` is that of the words under their add-one frequencies.  Without training
    rows all bytes are equally likely.
    """
    spark = rows.sparkSession
    learns = F.coalesce(training, F.lit(False))
    texts = rows.select(F.coalesce(text, F.lit("")).alias("text"), learns.alias("learns"))
    gathered = texts.mapInArrow(_gathered, "kind int, key long, n long").groupBy(F.least("kind", F.lit(1)).alias("kind"), "key")
    gathered = gathered.agg(F.sum(F.when(F.col("kind") < 2, F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("uses"))
    gathered = stored(gathered, "word-and-byte-counts")
    counts = gathered.where("kind = 0").select("key", "n")
    ends = rows.where(learns).count()
    known, total = counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens = total + ends
    spread = float(np.log10(train_tokens + known + (ends > 0) + 1))
    costs = stored(gram_costs(gathered.where("kind = 1")), "byte-costs")

    # Frequent words and byte sequences are looked up in the tasks.  All others, spread over many keys, are joined.
    words_ = most_frequent(counts, FREQUENT_WORDS)
    frequent = _Frequent(words_[0], np.log10(words_[1] + 1.0)), _Frequent(*most_frequent(costs, FREQUENT_GRAMS, "cost"))
    model = spark.sparkContext.broadcast(frequent)
    del frequent

    @F.arrow_udf("n_words long, near double, n_near long, rare array<long>, score double, far array<long>")
    def scored(texts: pa.Array) -> pa.Array:
        common_words, common_grams = model.value
        columns: list[list[np.ndarray]] = [[] for _ in range(9)]
        for part in slices(texts):
            starts, ends_, first = words(part)
            hashes = Hashes(part.data, fold_case=True).of(starts, ends_)
            edges = part.offsets + np.arange(len(part.offsets))
            of_words = common_words.summed(hashes, first)
            of_bytes = common_grams.summed(_grams(part), edges)
            for column, x in zip(columns, (np.diff(first), *of_words, *of_bytes), strict=True):
                column.append(x)
        n_words, near, n_near, n_rare, rare, score, _, n_far, far = (np.concatenate(c) if c else np.empty(0) for c in columns)
        arrays = [pa.array(n_words.astype(np.int64)), pa.array(near.astype(float)), pa.array(n_near.astype(np.int64))]
        arrays += [_lists(n_rare, rare), pa.array(score.astype(float)), _lists(n_far, far)]
        return pa.StructArray.from_arrays(arrays, ["n_words", "near", "n_near", "rare", "score", "far"])

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = rows.drop(*added)
    texts = kept.withColumn("_s", scored(F.coalesce(text, F.lit("")))).withColumn("_row", F.monotonically_increasing_id())
    texts = stored(texts, "scored-texts")
    rare = texts.select("_row", F.explode("_s.rare").alias("key")).join(counts, "key")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.col("n") + 1)).alias("_far"), F.count("n").alias("_n_far"))
    far = texts.select("_row", F.explode("_s.far").alias("key")).join(costs, "key")
    far = far.groupBy("_row").agg(F.sum("cost").alias("_far_score"))
    end = float(np.log10(ends + 1))
    out = texts.join(rare, "_row", "left").join(far, "_row", "left").withColumns(
        {
            "n_tokens": F.col("_s.n_words") + 1,
            "n_known": F.col("_s.n_near") + F.coalesce("_n_far", F.lit(0)) + F.lit(int(ends > 0)),
            "train_tokens": F.lit(train_tokens).cast("long"),
            "base_score": F.col("_s.near") + F.coalesce("_far", F.lit(0.0)) + end - (F.col("_s.n_words") + 1) * spread,
            "score": F.col("_s.score") + F.coalesce("_far_score", F.lit(0.0)),
        }
    )
    return out.select(*kept.columns, *added)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh of the ids is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = documents(spark, tables_dir).select("doc_id", "text", held_out.alias("held_out"))
    # The texts themselves are not kept with the scores.
    scored = score_texts(docs, ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
