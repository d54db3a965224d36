"""Vectorised reading of texts as UTF-8 bytes: slices of Arrow batches, words and hashes.

Texts are taken from Arrow's own buffers, so no Python string is made.  A slice joins
whole texts up to a size, which bounds the arrays that an operator builds at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Arrays of 8 bytes for each byte of a slice are common, so this decides how much memory a Python worker takes.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 2000

_BASE = 0x9E3779B97F4A7C1B  # odd, and 3 modulo 8, so that its powers differ in their low bits
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LEAST_BITS = (SLICE_BYTES - 1).bit_length()


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for 2**bits positions."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Slice:
    """Joined texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``; ``rows`` are their places in the batch."""

    data: np.ndarray
    offsets: np.ndarray
    rows: slice

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into slices of about ``limit`` bytes; NULL reads as an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts), first + SLICE_ROWS)
        part = ends[first : last + 1]
        yield Slice(raw[part[0] : part[-1]], part - part[0], slice(first, last))
        first = last


class Hashes:
    """Hashes of any spans of a byte array, each found in constant time.

    With ``fold_case`` the letters A to Z hash like a to z.  Another ``seed`` gives hashes that
    are independent of the first ones.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False, seed: int = 0) -> None:
        n = len(data)
        powers, self._inverse = _powers(max(_LEAST_BITS, n.bit_length()))
        table = mix(_VALUES + np.uint64(seed)) if seed else _VALUES
        values = (table[_LOWER] if fold_case else table)[data]
        values *= powers[:n]
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span from ``starts`` up to, not including, ``ends``."""
        out = self._sums[ends]
        out -= self._sums[starts]
        out *= self._inverse[starts]
        out += (ends - starts).astype(np.uint64)
        return mix(out)

    def running(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each place on."""
        out = self._sums[length:] - self._sums[:-length]
        out *= self._inverse[: len(out)]
        out += np.uint64(length)
        return mix(out)


def words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of bytes other than white space, and each text's first word.

    The third array has one entry more than there are texts: text ``i`` owns the words from
    ``first[i]`` up to ``first[i + 1]``.
    """
    full = ~_SPACE[part.data]
    n = len(full)
    edge = np.zeros(n + 1, dtype=bool)
    edge[part.offsets] = True
    starts = full.copy()
    starts[1:] &= ~full[:-1] | edge[1:n]
    ends = full.copy()
    ends[:-1] &= ~full[1:] | edge[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, part.offsets)
