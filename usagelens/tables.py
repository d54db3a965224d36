"""Reading the tables a job works on from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.session import prepare_session


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    prepare_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def usage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage table: one row per loaded log record."""
    return read_table(spark, tables_dir, "usage_log")


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incoming log directory as a binary-file listing (path, file_name, content, ...)."""
    return read_table(spark, tables_dir, "log_files")


def loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of processed files (file_name, loaded_at)."""
    return read_table(spark, tables_dir, "loaded_files")


def line_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A second server's log directory, listed like ``log_files``, with one record per line."""
    return read_table(spark, tables_dir, "line_log_files")
