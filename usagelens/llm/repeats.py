"""Cutting out passages that stand earlier in the corpus, found by sorting suffixes to a limited depth.

Two places repeat each other if their suffixes agree in the first ``threshold`` bytes, so
suffixes need to be ordered only that far.  They are ordered by most significant digit first:

1. The first digit of a suffix is a short run of bytes inside its window, the one with the
   smallest hash.  Neighbouring suffixes share it, so one row stands for all of them, and a run
   that occurs once settles them all: nothing repeats there.
2. The second digit is the whole block of bytes that these neighbouring suffixes span.  Equal
   blocks repeat as a whole, and only the first of each goes on.
3. Where one run stands in different blocks, their windows are dealt again by a longer run, and
   at last by all their bytes.

After each pass only groups with several members go on, as in any radix sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.bytetext import Hashes, Slice, slices
from usagelens.llm.storage import documents, stored

THRESHOLD = 100
RUNS = (24, 80)  # bytes; the last pass takes the whole window
_DIGITS = "digit long, rest long, id long, place long, known boolean"


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if width > done else x


def blocks(part: Slice, threshold: int, run: int, owner: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group neighbouring windows by their run: hash of the run, hash of the block, text, first window, how many.

    ``place`` are the windows' starts in the slice, in ascending order, and ``owner`` their texts.
    """
    if not len(place):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    runs = Hashes(part.data).running(run)
    bits = np.uint64(max(len(part.data).bit_length(), 1))
    numbered = ((runs >> bits) << bits) | np.arange(len(runs), dtype=np.uint64)
    anchor = (_sliding_least(numbered, threshold - run + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[place]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)]))
    count = np.diff(np.append(first, len(place)))
    low, anchor, owner = place[first], anchor[first], owner[first]
    block = Hashes(part.data, seed=1).of(low, low + count + threshold - 1) + (anchor - low).astype(np.uint64)
    return runs[anchor], block, owner, low - part.offsets[owner], count


def _all_windows(part: Slice, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    windows = np.maximum(part.sizes - threshold + 1, 0)
    owner = np.repeat(np.arange(len(windows)), windows)
    return owner, np.arange(len(owner)) + np.repeat(part.offsets[:-1] - (np.cumsum(windows) - windows), windows)


def _marked_windows(part: Slice, threshold: int, marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The windows of the marked blocks, as far as the text has them."""
    here = marks.slice(part.rows.start, part.rows.stop - part.rows.start)
    owner = np.repeat(np.arange(len(here)), here.value_lengths().fill_null(0).to_numpy())
    mark = here.flatten().to_numpy()
    count = mark & 255
    owner = np.repeat(owner, count)
    place = np.repeat(mark >> 8, count) + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    fits = place <= part.sizes[owner] - threshold
    owner = owner[fits]
    place = part.offsets[owner] + place[fits]
    order = np.argsort(place, kind="stable")
    return owner[order], place[order]


def _combined(digit, rest, ids, place) -> pa.RecordBatch:
    """Rows for the next pass; all but the first of equal ones are known to repeat, and spread by a digit of their own."""
    order = np.lexsort((place, ids, rest, digit))
    digit, rest, ids, place = digit[order], rest[order], ids[order], place[order]
    known = np.zeros(len(digit), bool)
    known[1:] = (digit[1:] == digit[:-1]) & (rest[1:] == rest[:-1])
    # Rows of one id and place are one occurrence, not a repetition.
    known[1:] &= (ids[1:] != ids[:-1]) | (place[1:] != place[:-1])
    digit = np.where(known, place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ ids.astype(np.uint64), digit)
    arrays = [pa.array(x) for x in (digit.view(np.int64), rest.view(np.int64), ids, place, known)]
    return pa.RecordBatch.from_arrays(arrays, ["digit", "rest", "id", "place", "known"])


def _block_rows(threshold: int, run: int, text: str):
    """Rows of the next pass from the columns _id and ``text``: of all windows or, with a column _marks, of the marked ones."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("_id").to_numpy()
            marks = batch.column("_marks") if "_marks" in batch.schema.names else None
            for part in slices(batch.column(text)):
                if len(part.data) < threshold:
                    continue
                windows = _all_windows(part, threshold) if marks is None else _marked_windows(part, threshold, marks)
                digit, block, owner, low, count = blocks(part, threshold, run, *windows)
                yield _combined(digit, block, ids[part.rows][owner], (low << 8) | count)

    return rows


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by digit, rest, id and place; tell which repeat an earlier one and which need another pass.

    Only the last row and the first ones of its groups are remembered, however large a group is.
    """
    last: tuple[int, int] | None = None  # digit and rest of the row before
    head = (0, 0)  # id and place of the first row of the same digit and rest
    waiting: tuple[int, int] | None = None  # first row of the same digit, while it has one kind of rest
    for batch in batches:
        digit, rest, ids, place, known = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        n = len(digit)
        if not n:
            continue
        same_digit, same = np.zeros(n, bool), np.zeros(n, bool)
        same_digit[1:] = digit[1:] == digit[:-1]
        same[1:] = same_digit[1:] & (rest[1:] == rest[:-1])
        if last is not None and digit[0] == last[0]:
            same_digit[0], same[0] = True, rest[0] == last[1]
        heads = np.maximum.accumulate(np.where(same, -1, np.arange(n)))
        head_id = np.where(heads < 0, head[0], ids[heads])
        head_place = np.where(heads < 0, head[1], place[heads])
        repeats = known | (same & ((ids != head_id) | (place != head_place)))
        again = same_digit & ~same & ~known
        # The first row of a digit goes on as soon as another kind of rest turns up.
        begins = np.flatnonzero(~same_digit)
        group = np.cumsum(~same_digit)  # 0: still the digit of the batch before
        several = np.zeros(group[-1] + 1, bool)
        several[group[again]] = True
        again[begins[several[1:]]] = True
        out_id, out_place = ids[repeats | again], place[repeats | again]
        out_again = again[repeats | again] & ~repeats[repeats | again]
        if waiting is not None and several[0]:
            out_id, out_place = np.append(out_id, waiting[0]), np.append(out_place, waiting[1])
            out_again = np.append(out_again, True)
        if group[-1]:
            start = begins[-1]
            waiting = None if several[-1] else (ids[start], place[start])
        elif several[0]:
            waiting = None
        last, head = (digit[-1], rest[-1]), (head_id[-1], head_place[-1])
        yield pa.RecordBatch.from_arrays([pa.array(out_id), pa.array(out_place), pa.array(out_again)], ["id", "place", "again"])


def _cut(threshold: int):
    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for part in slices(texts):
            start = _marked_windows(part, threshold, marks)[1]
            change = np.bincount(start, minlength=len(part.data) + 1)
            change -= np.bincount(start + threshold, minlength=len(part.data) + 1)
            covered = np.cumsum(change)[:-1] > 0
            opens = covered.copy()
            opens[1:] &= ~covered[:-1]
            begins = part.offsets[:-1][part.sizes > 0]
            opens[begins] = covered[begins]
            for values, out in ((covered, removed), (opens, spans)):
                sums = np.concatenate([[0], np.cumsum(values)])
                out.append(sums[part.offsets[1:]] - sums[part.offsets[:-1]])
            left = part.data[~covered].tobytes()
            edges = np.concatenate([[0], np.cumsum(part.sizes - removed[-1])])
            kept += [left[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        counts = [pa.array(np.concatenate(x) if x else np.empty(0, np.int64)) for x in (removed, spans)]
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *counts], ["kept", "n_removed", "n_spans"])

    return cut


def without_repeats(rows: DataFrame, key: str = "doc_id", text: str = "text", threshold: int = THRESHOLD) -> DataFrame:
    """Add ``kept``, the UTF-8 bytes of the text without repeated passages, and ``n_removed`` and ``n_spans``.

    A byte goes if it lies in ``threshold`` bytes that also start earlier: in a row of a smaller
    ``key``, or earlier in the same text; overlaps count.  All is judged on the input, so the
    first occurrence of a passage always stays whole.  Matches never cross rows.  A NULL text is
    an empty one.  A row without a key stays whole and convicts no other.  Rows that share a key
    are one document: what is found for it is cut from each of them.
    """
    if not RUNS[-1] < threshold < 256 + RUNS[0]:
        raise ValueError(f"threshold must be above {RUNS[-1]} and below {256 + RUNS[0]}")
    kept = rows.drop("kept", "n_removed", "n_spans")
    texts = kept.where(F.col(key).isNotNull()).withColumn("_id", F.col(key).cast("long"))

    def settled(digits: DataFrame) -> DataFrame:
        dealt = digits.repartition("digit").sortWithinPartitions("digit", "rest", "id", "place")
        return dealt.mapInArrow(_settled, "id long, place long, again boolean")

    def marks(found: DataFrame) -> DataFrame:
        return found.groupBy(F.col("id").alias("_id")).agg(F.collect_list("place").alias("_marks"))

    found = stored(settled(texts.select("_id", text).mapInArrow(_block_rows(threshold, RUNS[0], text), _DIGITS)), "repeated-blocks")
    repeated = found.where(~F.col("again"))
    # All columns travel in each of these joins, so that Spark exchanges the texts once for all of them.
    dealt = texts.repartition("_id")
    for run in (*RUNS[1:], threshold):
        found = settled(dealt.join(marks(found.where("again")), "_id").mapInArrow(_block_rows(threshold, run, text), _DIGITS))
        repeated = repeated.unionByName(found.where(~F.col("again")))
    none = F.array().cast("array<long>")
    cut = dealt.join(marks(repeated), "_id", "left").withColumn("_cut", _cut(threshold)(text, F.coalesce("_marks", none)))
    cut = cut.select(*kept.columns, "_cut.kept", "_cut.n_removed", "_cut.n_spans")
    whole = kept.where(F.col(key).isNull()).withColumn("kept", F.coalesce(text, F.lit("")).cast("binary"))
    return cut.unionByName(whole.withColumns({"n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long")}))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the passages of 100 bytes that stand earlier."""
    cut = without_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
