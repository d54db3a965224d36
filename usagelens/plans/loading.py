"""Loading log files into the usage table.

A load chooses files from the directory manifest, frames each file into pieces, classifies
every piece (loaded, ignored or rejected), writes loaded rows and rejects in one pass, and
then publishes them together with the chosen files' ledger entries.  Reading, framing, parsing and
writing form one stage with no shuffle; only the small list of chosen names is staged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.ingest import LOADED, REJECTED, classify_pieces, envelope_value
from usagelens.schema import DEFAULT_IGNORED_TEMPLATES, USAGE_LOG_COLUMNS
from usagelens.sinks.store import UsageStore
from usagelens.sources.files import (
    file_date,
    files_in_date_range,
    read_chosen,
    read_chosen_lines,
    select_files_to_load,
    select_latest_file,
)
from usagelens.sources.framing import frame_pieces, line_pieces


@dataclass
class LoadResult:
    """What one load did: its rows, the files it processed and the entries it appended."""

    load_id: str
    rows: DataFrame
    files: DataFrame
    entries_loaded: int
    files_processed: int


def stored_pieces(classified: DataFrame) -> DataFrame:
    """Loaded rows with a new Id and rejects, in the store's row layout."""
    kept = classified.where(F.col("outcome").isin(LOADED, REJECTED))
    loaded = F.col("outcome") == LOADED
    usage = [
        F.when(loaded, F.expr("uuid()")).alias("Id"),
        *[F.when(loaded, F.col(c)).alias(c) for c in USAGE_LOG_COLUMNS[1:]],
    ]
    return kept.select(
        *usage,
        F.when(~loaded, F.col("text")).alias("raw"),
        "reason",
        "piece_no",
        "outcome",
        F.col("file_name").alias("source_file"),
    )


def load_files(
    store: UsageStore,
    files: DataFrame,
    chosen: DataFrame,
    ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES,
    record: bool = True,
    lines: bool = False,
) -> LoadResult:
    """Load the ``chosen`` files (path, file_name) of the manifest ``files`` into ``store``.

    The chosen names are staged first and only these files are read.  Their rows and the ledger
    entries appear together when the load is published, and replace what earlier loads made of the
    same files.  Without ``record`` the files stay eligible for the next load.  With ``lines`` each
    line is one record, and nothing needs to be framed.
    """
    load_id = store.new_load_id()
    staged = store.stage(load_id, chosen, record)
    pieces = line_pieces(read_chosen_lines(files, staged)) if lines else frame_pieces(read_chosen(files, staged))
    store.write_load(load_id, stored_pieces(classify_pieces(pieces, ignored)))
    store.publish(load_id)
    loaded = store.usage_rows(load_id, with_source=True)
    return LoadResult(load_id, rows=loaded, files=staged, entries_loaded=loaded.count(), files_processed=staged.count())


def _ledger(store: UsageStore, ledger: DataFrame | None) -> DataFrame:
    own = store.ledger().select("file_name")
    return own if ledger is None else own.unionByName(ledger.select("file_name"))


def load_log_directory(
    store: UsageStore,
    files: DataFrame,
    today: str,
    ledger: DataFrame | None = None,
    ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES,
    lines: bool = False,
) -> LoadResult:
    """Load every new, closed log file: suffix .log, not today's, not in any ledger.

    ``ledger`` is an external list of processed names added to the store's own ledger.
    A second run with the same inputs loads nothing.  ``lines`` is the fast path for directories
    that hold one record per line.
    """
    chosen = select_files_to_load(files, _ledger(store, ledger), today)
    return load_files(store, files, chosen, ignored, lines=lines)


def load_specific_file(
    store: UsageStore,
    files: DataFrame,
    file_name: str,
    ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES,
    record: bool = True,
) -> LoadResult:
    """Load the one file with exactly this name, skipping suffix, today and ledger checks.

    A name that matches no file loads nothing and raises nothing.
    """
    chosen = files.where(F.col("file_name") == F.lit(file_name))
    return load_files(store, files, chosen, ignored, record=record)


def load_latest_file(
    store: UsageStore,
    files: DataFrame,
    today: str,
    ledger: DataFrame | None = None,
    ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES,
) -> LoadResult:
    """Load only the greatest-named file a directory load would read.

    Repeated runs walk a backlog from the newest name to the oldest.
    """
    chosen = select_latest_file(files, _ledger(store, ledger), today)
    return load_files(store, files, chosen, ignored)


def reload_files(
    store: UsageStore,
    files: DataFrame,
    date_from: str,
    date_to: str,
    today: str,
    ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES,
) -> LoadResult:
    """Reprocess the log files dated in [date_from, date_to], replacing their earlier rows.

    The ledger is not consulted, only appended to; rows of other files are untouched, and a
    repeated run leaves the same table.
    """
    chosen = files_in_date_range(files, date_from, date_to, today)
    return load_files(store, files, chosen, ignored)


def file_reconciliation(files: DataFrame, ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES) -> DataFrame:
    """Per log file, how many pieces were loaded, ignored or rejected; empty files give zeros.

    Law: records = loaded + ignored + rejected.  Counting happens per file inside one
    aggregation after framing, then a left join restores files with no pieces.
    """
    logs = files.where(F.col("file_name").endswith(".log"))
    classified = classify_pieces(frame_pieces(logs), ignored)
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("outcome") == LOADED, 1)).alias("loaded"),
        F.count(F.when(F.col("outcome") == "ignored", 1)).alias("ignored"),
        F.count(F.when(F.col("outcome") == REJECTED, 1)).alias("rejected"),
    )
    out = logs.select("file_name").join(counts, "file_name", "left")
    return out.select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "loaded", "ignored", "rejected")],
    )


def quarantine_rejects(files: DataFrame, ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES) -> DataFrame:
    """Every piece of the given files that cannot become a usage row, as (file, raw, reason)."""
    classified = classify_pieces(frame_pieces(files), ignored)
    rejected = classified.where(F.col("outcome") == REJECTED)
    return rejected.select(F.col("file_name").alias("file"), F.col("text").alias("raw"), "reason")


def late_record_report(files: DataFrame) -> DataFrame:
    """Records written into a log file dated differently from the record's own local date.

    written_date is the first ten characters of the record's Timestamp text (local, offset
    not applied); file_date the first eight-digit run of the name.  days_late is their
    difference in days, negative when the record is dated later than its file.
    """
    logs = files.where(F.col("file_name").endswith(".log"))
    pieces = frame_pieces(logs).where(F.col("kind") == "record")
    parsed = pieces.select("file_name", "record_no", F.from_json("text", "map<string,string>").alias("_m"))
    ts_text = envelope_value(F.col("_m"), "Timestamp")
    dated = parsed.where(F.col("_m").isNotNull()).select(
        "file_name",
        "record_no",
        F.try_to_date(F.substring(ts_text, 1, 10), "yyyy-MM-dd").alias("written_date"),
        file_date("file_name").alias("file_date"),
    )
    late = dated.where(F.col("written_date").isNotNull() & (F.col("written_date") != F.col("file_date")))
    return late.select(
        "file_name",
        "record_no",
        "written_date",
        "file_date",
        F.datediff("file_date", "written_date").alias("days_late"),
    )
