"""Periodic runs of words: stretches in which a passage repeats itself at least three times.

The runs of short periods are found by comparing the words with themselves a few places on.
Longer ones are found through string synchronising sets.  For each power of two, w, a hash
selects places by what the words around them say, so that equal passages are selected at equal
places, about two in w words.  In a run of period p the selected places return after p words with
equal surroundings, and so propose p.  Inside a stretch of a much shorter period nothing is
selected, but such stretches are known from the smaller powers by then.  Each proposal is extended
both ways as far as the words agree.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.bytetext import Hashes, Slice, mix, slices, words

LEAST_WORDS = 24
REPEATS = 3
#: Periods up to this one are found by direct comparison; the first synchronising set proposes those from six on.
SHORT_PERIODS = 5
FIRST_WIDTH = 4
_NEVER = np.uint64(2**64 - 1)


def named_blocks(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, 4 ... up to ``longest`` symbols: a name for each block of so many, equal for equal blocks."""
    names, width = [symbols], 1
    while 2 * width <= longest:
        names.append(mix(names[-1][:-width] * np.uint64(0x9E3779B97F4A7C15) + names[-1][width:]))
        width *= 2
    return names


def _agreement(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many symbols are equal from the places a and b on, or before them; each a is less than its b."""
    a, b = a.copy(), b.copy()
    begin = a.copy()
    for level in range(len(names) - 1, -1, -1):
        width, table = 1 << level, names[level]
        inside = b < len(table) if forward else a >= width
        x, y = (a, b) if forward else (a - width, b - width)
        same = inside & (table[np.where(inside, x, 0)] == table[np.where(inside, y, 0)])
        step = np.where(same, width if forward else -width, 0)
        a += step
        b += step
    return np.abs(a - begin)


def _short_period(symbols: np.ndarray, period: int) -> np.ndarray:
    """Rows (start, end, period) of all maximal stretches of this period with enough repeats."""
    same = np.concatenate([[False], symbols[:-period] == symbols[period:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    found = np.column_stack([edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period)])
    return found[found[:, 1] - found[:, 0] >= REPEATS * period]


def _least_of_next(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :])


def synchronising_places(names: np.ndarray, width: int, known: np.ndarray) -> np.ndarray:
    """Places chosen by their next 2 * ``width`` symbols alone, at least one in ``width`` outside short-period stretches.

    ``names`` are those of blocks of ``width`` symbols, and ``known`` holds the runs of periods up
    to a third of it.  Blocks inside these are never the least.
    """
    short = known[(3 * known[:, 2] <= width) & (known[:, 1] - known[:, 0] >= width)]
    change = np.bincount(short[:, 0], minlength=len(names) + 1) - np.bincount(short[:, 1] - width + 1, minlength=len(names) + 1)
    order = np.where(np.cumsum(change)[:-1] > 0, _NEVER, names)
    least = _least_of_next(order, width + 1)
    return np.flatnonzero((least != _NEVER) & ((least == order[: len(least)]) | (least == order[width:])))


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """All maximal runs of three repeats or more as rows (start, end, smallest period), sorted.

    No run may be longer than ``longest`` symbols.
    """
    names = named_blocks(symbols, longest)
    found = np.concatenate([_short_period(symbols, p) for p in range(1, SHORT_PERIODS + 1)])
    level = FIRST_WIDTH.bit_length() - 1
    while 9 << level <= 2 * longest:  # three times the least period of this width
        width = 1 << level
        places = synchronising_places(names[level], width, found)
        around = names[level + 1][places]
        order = np.argsort(around, kind="stable")
        places, around = places[order], around[order]
        pairs = []
        # Equal surroundings are over a third of the width apart, so this ends after nine steps.
        for step in count(1):
            gap = places[step:] - places[:-step]
            near = (around[step:] == around[:-step]) & (gap < 3 * width)
            if not near.any():
                break
            at = np.flatnonzero(near & (2 * gap >= 3 * width))
            pairs.append(np.column_stack([places[at], places[at + step]]))
        if pairs:
            a, b = np.concatenate(pairs).T
            start, end = a - _agreement(names, a, b, False), b + _agreement(names, a, b, True)
            runs = np.column_stack([start, end, b - a])[end - start >= REPEATS * (b - a)]
            found = np.concatenate([found, np.unique(runs, axis=0)])
        level += 1
    # A run of period p has the period 2p too, over the same words.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1))[:size] > 0


def _text_runs(part: Slice, least: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text of a slice, and its words without the repeats."""
    starts, ends, first = words(part)
    texts, sizes = len(part.sizes), np.diff(first)
    owner = np.repeat(np.arange(texts), sizes)
    # Each text ends with a symbol of its own, so that no run goes on in the next one.
    symbols = np.empty(len(starts) + texts, np.uint64)
    symbols[np.arange(len(starts)) + owner] = Hashes(part.data).of(starts, ends)
    symbols[first[1:] + np.arange(texts)] = mix(np.arange(1 << 40, (1 << 40) + texts, dtype=np.uint64))
    runs = find_runs(symbols, int(sizes.max(initial=0)) + 1)
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    edges = first[:-1] + np.arange(texts)
    of = np.searchsorted(edges, runs[:, 0], side="right") - 1
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=texts))]).astype(np.int32)
    columns = [runs[:, 0] - edges[of], runs[:, 1] - runs[:, 0], runs[:, 2]]
    listed = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])

    kept = ~_covered(runs[:, 0] + runs[:, 2], runs[:, 1], len(symbols))[np.arange(len(starts)) + owner]
    starts, ends, owner = starts[kept], ends[kept], owner[kept]
    joined = ends[:-1][owner[1:] == owner[:-1]]  # the white space after a word that another one follows
    data = part.data.copy()
    data[joined] = ord(" ")
    stays = _covered(starts, ends, len(data))
    stays[joined] = True
    left = np.concatenate([[0], np.cumsum(stays)])[part.offsets].astype(np.int32)
    collapsed = pa.Array.from_buffers(pa.string(), texts, [None, pa.py_buffer(left), pa.py_buffer(data[stays])])
    return pa.ListArray.from_arrays(pa.array(offsets), listed), collapsed


def word_runs(text: Column | str, least: int = LEAST_WORDS) -> Column:
    """A struct of ``runs`` (start, length, period) and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of at least ``least`` words and three periods that no neighbouring word
    extends; words are counted from 0 and are runs of bytes other than ASCII white space.  The
    words that stay are joined by single spaces.  NULL, empty and blank texts have no run and
    collapse to an empty text.  Runs may overlap; a word goes if it repeats in any of them.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        parts = [_text_runs(part, least) for part in slices(texts)]
        return pa.StructArray.from_arrays([pa.concat_arrays(x) for x in zip(*parts, strict=True)], ["runs", "collapsed"])

    return found(F.coalesce(text, F.lit("")))


def run_report(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: how many runs its text has, its most repetitive run, and digests of runs and collapsed text.

    The most repetitive run has the most periods; ties go to the one that starts first, then to
    the shorter period.  Without a run its columns are NULL.  Rows that share a key give a row each.
    """
    found = rows.select(key, word_runs(text).alias("_f")).select(key, "_f.runs", "_f.collapsed")
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", none, lambda best, r: F.when(more(best, r), r).otherwise(best))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = found.withColumns({"n_runs": F.size("runs").cast("long"), "_b": best})
    return found.select(
        key,
        "n_runs",
        "_b.start",
        "_b.length",
        "_b.period",
        F.expr("1000 * _b.length div _b.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
