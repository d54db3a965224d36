"""Session settings the library relies on, and the shared folder it writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every query in this package assumes.

    Event times are UTC instants, so calendar days and hours are UTC ones.  Payloads
    keep the last of two equal keys instead of being lost, or failing the whole job.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return small_batches(spark)


def small_batches(spark: SparkSession) -> SparkSession:
    """Hand only a few megabytes at a time to Python, where whole files and texts pass through."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints written by jobs.

    It is the folder named by ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh temporary folder, which is then recorded as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="usagelens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/usagelens/{job}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to a new folder of the shared storage and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    """
    folder = run_dir(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
