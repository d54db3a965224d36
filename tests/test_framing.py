import json
import os
import subprocess
import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from usagelens.sinks.store import UsageStore
from usagelens.sources import framing
from usagelens.sources.framing import RECORD, STRAY, UNCLOSED, _frame_batches, frame_pieces, iter_pieces, split_pieces


def test_back_to_back_indented_and_bom():
    text = '﻿{"a":1}{"b":"}"}\r\n{\n  "c": {"d": "{"}\n}'
    pieces = split_pieces(text)
    assert [k for k, _ in pieces] == [RECORD, RECORD, RECORD]
    assert [json.loads(t) for _, t in pieces] == [{"a": 1}, {"b": "}"}, {"c": {"d": "{"}}]


def test_stray_text_and_unclosed_last_record():
    text = '{"a":1}\nnot json here\n{"b":2}\n{"c": "cut'
    assert split_pieces(text) == [
        (RECORD, '{"a":1}'),
        (STRAY, "not json here"),
        (RECORD, '{"b":2}'),
        (UNCLOSED, '{"c": "cut'),
    ]


def test_escaped_quotes_and_braces_inside_strings():
    record = r'{"sql":"SELECT \"{\" FROM t WHERE x = \"}}\""}'
    assert split_pieces(record + record) == [(RECORD, record), (RECORD, record)]


def test_blank_file_has_no_pieces():
    assert split_pieces("") == []
    assert split_pieces(" \n\t ") == []


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.dictionaries(
            st.text(min_size=1, max_size=5),
            st.one_of(st.text(max_size=8), st.integers(), st.lists(st.text(max_size=3), max_size=3)),
            max_size=4,
        ),
        max_size=6,
    ),
    st.sampled_from(["", "\n", "\r\n", "  "]),
    st.booleans(),
)
def test_round_trip_of_any_objects(objects, separator, indent):
    texts = [json.dumps(o, indent=2 if indent else None) for o in objects]
    pieces = split_pieces(separator.join(texts))
    assert [k for k, _ in pieces] == [RECORD] * len(objects)
    assert [json.loads(t) for _, t in pieces] == objects


def test_spark_framing_numbers_records_per_file(spark):
    files = spark.createDataFrame(
        [("a.log", b'{"x":1}\n{"x":2}'), ("b.log", b"junk\n{\"y\":1}"), ("c.log", b"")],
        "file_name string, content binary",
    )
    rows = sorted(frame_pieces(files).collect(), key=lambda r: (r.file_name, r.piece_no))
    assert [(r.file_name, r.piece_no, r.kind, r.record_no) for r in rows] == [
        ("a.log", 1, RECORD, 1),
        ("a.log", 2, RECORD, 2),
        ("b.log", 1, STRAY, None),
        ("b.log", 2, RECORD, 1),
    ]


def test_python_holds_few_files_at_a_time(spark):
    # Made-up files of a megabyte each, all in one task.
    files = spark.range(0, 30, 1, 1).select(F.concat("id", F.lit(".log")).alias("file_name"), F.repeat(F.lit("{} "), 350_000).cast("binary").alias("content"))
    sizes = files.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    rows = [r["n"] for r in sizes.collect()]
    assert sum(rows) == 30 and max(rows) <= 5


def test_pieces_of_a_large_file_leave_python_bit_by_bit():
    # A made-up file of 3 MB with a stray word in the middle.
    record = '{"x": "' + "é" * 90 + '"}'
    content = "\n".join([record] * 8000 + ["stray"] + [record] * 8000).encode()
    files = pa.RecordBatch.from_pydict({"file_name": ["a.log", "b.log"], "content": [content, None]})
    batches = list(_frame_batches(iter([files])))
    assert max(b.nbytes for b in batches) < 1_000_000
    rows = pa.Table.from_batches(batches)
    assert rows["piece_no"].to_pylist() == list(range(1, 16_002))
    assert rows["record_no"].to_pylist() == [*range(1, 8001), None, *range(8001, 16_001)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text('{}"\\ aé\n', min_size=1, max_size=6), max_size=12))
def test_slices_give_the_pieces_of_the_whole_text(slices):
    assert list(iter_pieces(slices)) == split_pieces("".join(slices))


def test_large_files_enter_python_in_slices(spark, monkeypatch):
    # Made-up files: one with two-byte letters all over and an open end, an empty one, one without content.
    text = "\ufeff" + ('{"x": "' + "é" * 50 + '"}\n') * 8000 + "stray" + '{"open": "' + "é" * 300_000
    rows = [("a.log", text.encode()), ("b.log", b""), ("c.log", None), ("d.log", b"{}")]
    files = spark.createDataFrame(rows, "file_name string, content binary").coalesce(1)
    found = [(r.file_name, r.piece_no, r.kind, r.text) for r in frame_pieces(files).orderBy("file_name", "piece_no").collect()]
    assert found == [("a.log", n, *piece) for n, piece in enumerate(split_pieces(text), 1)] + [("d.log", 1, RECORD, "{}")]

    def longest(batches):
        for batch in batches:
            size = max(len(content) for content in batch.column("content").to_pylist())
            yield pa.RecordBatch.from_pylist([{"file_name": None, "piece_no": size, "kind": None, "record_no": None, "text": None}], framing._PIECES_SCHEMA)

    monkeypatch.setattr(framing, "_frame_batches", longest)
    assert max(r.piece_no for r in frame_pieces(files).collect()) <= 1 << 18


def test_framing_does_not_load_pandas():
    code = """
import sys
import pyarrow as pa
from usagelens.sources.framing import _frame_batches, _text_column
columns = [_text_column(["a.log"]), _text_column(['{"a": 1} stray']).view(pa.binary())]
files = pa.RecordBatch.from_arrays(columns, ["file_name", "content"])
assert sum(batch.num_rows for batch in _frame_batches(iter([files]))) == 2
assert "pandas" not in sys.modules
"""
    subprocess.run([sys.executable, "-c", code], check=True, cwd=os.path.dirname(os.path.dirname(framing.__file__)) + "/..")


def test_the_journal_needs_no_python_workers(spark, workdir):
    store = UsageStore(spark, f"{workdir}/journal-only")
    store.publish("a")
    store.publish("b")
    store.take_back("a")
    loads = store._loads()[0]
    assert [r["load_id"] for r in loads.collect()] == ["b"]
    assert "ExistingRDD" not in loads._jdf.queryExecution().toString()
