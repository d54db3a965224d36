"""The log directory as a manifest, and which of its files a load reads.

A manifest has one row per file with at least ``path`` and ``file_name`` (the base name);
it can come from ``spark.read.format("binaryFile")`` or from a stored listing.  Selection
is a few filters and anti-joins against the ledger of processed files, so only the chosen
names ever matter to the driver.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SUFFIX = ".log"
# Names broadcast at a time, of some 100 bytes each.
BROADCAST_NAMES = 500_000


def read_log_directory(spark: SparkSession, directory: str | list[str]) -> DataFrame:
    """The files directly in ``directory``, or those of a list of paths, as (path, file_name, modified_at, length, content)."""
    raw = spark.read.format("binaryFile").load(directory)
    return raw.select(
        "path",
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def list_log_directory(spark: SparkSession, directory: str) -> DataFrame:
    """The files directly in ``directory`` by name only; none of them is opened."""
    return read_log_directory(spark, directory).drop("content")


def _paths(chosen: DataFrame) -> list[str]:
    # Paths are read as patterns, so their special characters are escaped.
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", row["path"]) for row in chosen.select("path").collect()]


def read_chosen(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ``chosen`` files (path, file_name) with their ``content``.

    A manifest without that column is read from the chosen paths alone.  In a stored one the names
    are broadcast to the scan, in several rounds if there are very many, so no content is exchanged.
    """
    if "content" not in files.columns:
        paths = _paths(chosen)
        return read_log_directory(files.sparkSession, paths) if paths else files.withColumn("content", F.lit(None).cast("binary")).limit(0)
    names = chosen.select("file_name").distinct()
    rounds = max(1, -(-names.count() // BROADCAST_NAMES))
    part = F.pmod(F.xxhash64("file_name"), F.lit(rounds))
    read = (files.join(F.broadcast(names.where(part == i)), "file_name", "left_semi") for i in range(rounds))
    return reduce(DataFrame.unionByName, read)


def read_chosen_lines(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """The lines of the ``chosen`` files: (file_name, piece_no, line), ended by LF, CR or CRLF and nothing else.

    Files named by a manifest without ``content`` are read by the text source, which splits large
    ones over many tasks and gives no line numbers.  A byte-order mark before the first line goes.
    """
    if "content" not in files.columns:
        paths, numbers = _paths(chosen), F.lit(None).cast("int").alias("piece_no")
        if not paths:
            return files.sparkSession.createDataFrame([], "file_name string, piece_no int, line string")
        lines = files.sparkSession.read.text(paths)
        return lines.select(F.col("_metadata.file_name").alias("file_name"), numbers, F.col("value").alias("line"))
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^\ufeff", "")
    return read_chosen(files, chosen).select("file_name", F.posexplode(F.split(text, r"\r\n|\r|\n")).alias("piece_no", "line"))


def file_date(name: Column | str) -> Column:
    """The date in a file name: its first run of eight digits read as yyyyMMdd."""
    col = F.col(name) if isinstance(name, str) else name
    return F.to_date(F.nullif(F.regexp_extract(col, r"(\d{8})", 1), F.lit("")), "yyyyMMdd")


def with_log_suffix(files: DataFrame) -> DataFrame:
    """Files whose name ends with the log suffix (case-sensitive)."""
    return files.where(F.col("file_name").endswith(LOG_SUFFIX))


def skip_current_day(files: DataFrame, today: str) -> DataFrame:
    """Drop files whose name contains today's yyyyMMdd stamp: they are still being written."""
    return files.where(~F.col("file_name").contains(today))


def select_new_files(files: DataFrame, ledger: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Files whose exact name is neither in the ledger nor already staged.

    Anti-joins on the name; repeated ledger names change nothing.  The ledger holds one
    row per processed file, far fewer rows than the data, and Spark broadcasts it only when
    its measured size allows.
    """
    done = ledger.select("file_name").distinct()
    out = files.join(done, "file_name", "left_anti")
    if staged is not None:
        out = out.join(staged.select("file_name").distinct(), "file_name", "left_anti")
    return out


def select_files_to_load(files: DataFrame, ledger: DataFrame, today: str) -> DataFrame:
    """Closed, correctly named and not yet processed files, as (path, file_name, ...)."""
    return select_new_files(skip_current_day(with_log_suffix(files), today), ledger)


def select_latest_file(files: DataFrame, ledger: DataFrame, today: str) -> DataFrame:
    """Of the files a load would read, the one with the greatest name (not the newest time)."""
    return select_files_to_load(files, ledger, today).orderBy(F.col("file_name").desc()).limit(1)


def files_in_date_range(files: DataFrame, date_from: str, date_to: str, today: str) -> DataFrame:
    """Log files whose name date lies in [date_from, date_to] (yyyyMMdd), today's excluded."""
    d = file_date("file_name")
    lo = F.to_date(F.lit(date_from), "yyyyMMdd")
    hi = F.to_date(F.lit(date_to), "yyyyMMdd")
    return skip_current_day(with_log_suffix(files), today).where((d >= lo) & (d <= hi))
