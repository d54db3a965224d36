"""Framing log file bytes into JSON records.

A log file is a sequence of JSON objects whose line breaks carry no meaning: records may
sit one per line, span lines when indented, or follow each other directly.  Spark's JSON
reader keeps only the first of back-to-back objects, so files are framed here: a record runs
from an opening brace outside any record to its matching closing brace, where braces inside
JSON strings (with backslash escapes) do not count.

Framing is inherently sequential within one file, so it runs in Python over Arrow batches
with ``mapInArrow``; files are framed in parallel across tasks and the output is ordinary rows
for the JVM-side parsing that follows.  A file enters and leaves Python in slices, so that a worker's
memory follows the longest record and not the largest file.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A JSON string (unterminated ones run to the end of the text), or a brace.
_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*(?:"|\\?\Z)|[{}]', re.S)

# Kinds of pieces a file splits into.
RECORD = "record"
STRAY = "stray"
UNCLOSED = "unclosed"

# Files enter Python in slices of this many bytes, and pieces leave it in batches of about as many characters.
_SLICE = 1 << 18

PIECES_DDL = "file_name string, piece_no int, kind string, record_no int, text string"


def split_pieces(text: str) -> list[tuple[str, str]]:
    """All (kind, text) pieces of decoded file text, in file order."""
    return list(iter_pieces([text]))


def iter_pieces(slices: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Split decoded file text, given in non-empty slices, into (kind, text) pieces in file order.

    Records keep their exact text; each stretch of non-blank text between records is one
    ``stray`` piece, trimmed; an object still open at the end is one ``unclosed`` piece from
    its brace to the end, trimmed.  A leading byte-order mark is skipped.
    """
    slices = iter(slices)
    text = next(slices, "").removeprefix("\ufeff")
    while True:
        pos = 0
        while (start := text.find("{", pos)) >= 0 and (end := _record_end(text, start)) > 0:
            if gap := text[pos:start].strip():
                yield STRAY, gap
            yield RECORD, text[start:end]
            pos = end
        text = text[pos:]
        more = _next_text(slices, len(text))
        if not more:
            break
        text += more
    gap, brace, rest = text.partition("{")
    if gap := gap.strip():
        yield STRAY, gap
    if brace:
        yield UNCLOSED, (brace + rest).strip()


def _record_end(text: str, start: int) -> int:
    """Where the record that opens at ``start`` ends, or -1 if it is still open."""
    depth = 0
    for m in _TOKEN.finditer(text, start):
        tok = m.group()
        if tok == "{":
            depth += 1
        elif tok == "}":
            depth -= 1
            if depth == 0:
                return m.end()
    return -1


def _next_text(slices: Iterator[str], least: int) -> str:
    """The next slices, as long as the text left open, so that a long record is not scanned anew for each of them."""
    parts, size = [], 0
    for part in slices:
        parts.append(part)
        size += len(part)
        if size >= least:
            break
    return "".join(parts)


_PIECES_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("piece_no", pa.int32()),
        ("kind", pa.string()),
        ("record_no", pa.int32()),
        ("text", pa.string()),
    ]
)


def _file_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, bytes]]:
    """Each slice with the number of its file in the task and the file's name."""
    file_no = 0
    for batch in batches:
        names, contents = batch.column("file_name"), batch.column("content")
        # Without slice numbers each row is a whole file.
        numbers = batch.column("slice_no").to_pylist() if "slice_no" in batch.schema.names else [0] * batch.num_rows
        for i, slice_no in enumerate(numbers):
            file_no += slice_no == 0
            yield file_no, names.slice(i, 1), contents[i].as_py() or b""


def _frame_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, slices in groupby(_file_slices(batches), key=lambda s: s[0]):
        _, name, first = next(slices)
        texts = codecs.iterdecode(chain([first], (content for _, _, content in slices)), "utf-8", "replace")
        record_no = size = 0
        rows: list[tuple] = []
        for piece_no, (kind, piece) in enumerate(iter_pieces(texts), 1):
            record_no += kind == RECORD
            rows.append((piece_no, kind, record_no, piece))
            size += len(piece)
            if size >= _SLICE:
                yield _piece_batch(name, rows)
                rows, size = [], 0
        if rows:
            yield _piece_batch(name, rows)


def _piece_batch(name: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
    piece_no, kinds, record_no, texts = zip(*rows, strict=True)
    is_record = np.array([kind == RECORD for kind in kinds])
    columns = [pa.concat_arrays([name] * len(rows)), _int_column(piece_no), _text_column(kinds), _int_column(record_no, is_record), _text_column(texts)]
    return pa.RecordBatch.from_arrays(columns, schema=_PIECES_SCHEMA)


# Columns are made from buffers, since ``pa.array`` loads pandas, which takes more memory in each worker than the data.


def _int_column(values: Sequence[int], valid: np.ndarray | None = None) -> pa.Array:
    bits = None if valid is None else pa.py_buffer(np.packbits(valid, bitorder="little"))
    return pa.Array.from_buffers(pa.int32(), len(values), [bits, pa.py_buffer(np.array(values, "int32"))])


def _text_column(values: Sequence[str]) -> pa.Array:
    encoded = [value.encode() for value in values]
    ends = np.cumsum([0, *map(len, encoded)], dtype="int32")
    return pa.StringArray.from_buffers(len(values), pa.py_buffer(ends), pa.py_buffer(b"".join(encoded)))


def frame_pieces(files: DataFrame) -> DataFrame:
    """Every piece of every file: records, stray text and an unclosed last object.

    ``files`` needs ``file_name`` and ``content`` (bytes, UTF-8).  One output row per piece
    with ``piece_no`` (1-based, all pieces) and ``record_no`` (1-based among records).
    Only the two needed columns enter the Python worker, the content in slices that stay in order.
    """
    last = F.floor(F.octet_length("content") / _SLICE).cast("int")
    slices = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col("content"), i * _SLICE + 1, F.lit(_SLICE)))
    return files.select("file_name", F.posexplode(slices).alias("slice_no", "content")).mapInArrow(_frame_batches, PIECES_DDL)


def frame_log_records(files: DataFrame) -> DataFrame:
    """One row per complete JSON record: file_name, record_no and the exact record text."""
    pieces = frame_pieces(files).where(F.col("kind") == RECORD)
    return pieces.select("file_name", "record_no", F.col("text").alias("record"))


def line_pieces(lines: DataFrame) -> DataFrame:
    """Each non-blank line (file_name, piece_no, line) as one piece, for files that hold one record per line.

    A line that is no record becomes a reject by itself and leaves its neighbours alone.
    """
    pieces = lines.select("file_name", "piece_no", F.regexp_replace("line", r"(?U)^\s+|\s+$", "").alias("text"))
    return pieces.where(F.col("text") != "").withColumn("kind", F.lit(RECORD))
