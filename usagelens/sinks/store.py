"""A usage table on Parquet that grows by whole loads, with its rejects and its ledger of processed files.

Layout under ``root``:

* ``files/load_id=<id>/`` -- the files that a load chose, written before any of their rows.
* ``rows/batch=<id>/`` -- the pieces of a load, by ``outcome`` (``loaded`` or ``rejected``).  Loaded rows
  carry the usage table's fourteen columns, rejects carry ``raw`` and ``reason``.
* ``archive/run=<id>/month=<month>/`` -- old requests that left the usage table, as pieces too.
* ``journal/`` -- one small file for each event: a load was published or taken back, batches were merged,
  or old requests archived.
* ``deferred/`` -- files that a stream saw while they were still being written.

Readers see what the journal names, so a load appears whole, with the single file that publishes
it, and a run that dies before that is simply run again.  Where published loads share a file, the
latest one counts.  Nothing that was written is ever changed or deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from usagelens.schema import USAGE_LOG_COLUMNS
from usagelens.session import stored

_USAGE_DDL = ", ".join(f"`{c}` {'timestamp' if c == 'Timestamp' else 'string'}" for c in USAGE_LOG_COLUMNS)
ROWS_DDL = f"{_USAGE_DDL}, raw string, reason string, piece_no int, source_file string, load_id string, batch string, outcome string"
FILES_DDL = "path string, file_name string, recorded boolean, load_id string"
JOURNAL_DDL = "event string, id string, replaces array<string>, at timestamp"
#: A month of the archive is written as at most so many files by each run.
ARCHIVE_FILES = 64


@dataclass(frozen=True)
class UsageStore:
    """Paths of one stored usage table and its side tables."""

    spark: SparkSession
    root: str

    def new_load_id(self) -> str:
        return uuid.uuid4().hex

    def _read(self, name: str, ddl: str) -> DataFrame:
        try:
            return self.spark.read.schema(ddl).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(ddl)])

    def _note(self, event: str, id_: str, replaces: list[str] | None = None) -> None:
        """Add an event to the journal; it is one file, so it appears at once."""
        replaced = F.array(*map(F.lit, replaces or [])).cast("array<string>")
        row = self.spark.range(0, 1, 1, 1).select(F.lit(event).alias("event"), F.lit(id_).alias("id"), replaced.alias("replaces"))
        row.withColumn("at", F.current_timestamp()).write.mode("append").parquet(f"{self.root}/journal")

    def _journal(self) -> list:
        """All events in order.  There is one for each load and not for each file, so they fit the driver."""
        return self._read("journal", JOURNAL_DDL).orderBy("at").collect()

    def _loads(self) -> tuple[DataFrame, list[str]]:
        """The visible loads (load_id, at), and the batches that hold their rows."""
        events = self._read("journal", JOURNAL_DDL)
        journal = events.collect()
        gone = {e["id"] for e in journal if e["event"] == "taken back"}
        merged = {batch for e in journal for batch in e["replaces"]}
        loads = events.where((F.col("event") == "published") & ~F.col("id").isin(gone)).select(F.col("id").alias("load_id"), "at")
        batches = [e["id"] for e in journal if e["event"] != "taken back" and e["id"] not in merged]
        return loads, batches

    def _files(self, loads: DataFrame) -> DataFrame:
        """The files of visible loads, and whether a later load has replaced them."""
        files = self._read("files", FILES_DDL).join(F.broadcast(loads), "load_id")
        latest = files.groupBy("file_name").agg(F.max(F.struct("at", "load_id"))["load_id"].alias("_latest"))
        return files.join(latest, "file_name").withColumn("replaced", F.col("load_id") != F.col("_latest")).drop("_latest")

    def ledger(self) -> DataFrame:
        """Processed files recorded by this store: (file_name, loaded_at)."""
        return self._files(self._loads()[0]).where("recorded").select("file_name", F.col("at").alias("loaded_at"))

    def pieces(self) -> DataFrame:
        """All stored pieces of the visible loads, each file's from its latest load."""
        loads, batches = self._loads()
        return self._visible(self._read("rows", ROWS_DDL).where(F.col("batch").isin(batches)), loads)

    def _visible(self, rows: DataFrame, loads: DataFrame) -> DataFrame:
        replaced = self._files(loads).where("replaced").select(F.col("file_name").alias("source_file"), "load_id").distinct()
        # The names of files that were loaded again go to the rows.  Exchanged by file, the rows of a large file, and
        # all rows that come from none, would meet in one task.
        rows = rows.join(F.broadcast(loads.select("load_id")), "load_id", "left_semi")
        return rows.join(F.broadcast(replaced), ["source_file", "load_id"], "left_anti")

    def load_ids(self) -> list[str]:
        """The visible loads in the order in which they were published."""
        return [row["load_id"] for row in self._loads()[0].orderBy("at").collect()]

    def rows_of(self, loads: list[str]) -> DataFrame:
        """What the usage table holds of some loads."""
        return self.pieces().where((F.col("outcome") == "loaded") & F.col("load_id").isin(loads)).select(*USAGE_LOG_COLUMNS)

    def usage_rows(self, load_id: str | None = None, with_source: bool = False) -> DataFrame:
        """The stored usage table, or one load's part of it; ``with_source`` adds the source file name first."""
        rows = self.pieces() if load_id is None else self._read("rows", ROWS_DDL).where(F.col("batch") == load_id)
        columns = ["source_file", *USAGE_LOG_COLUMNS] if with_source else USAGE_LOG_COLUMNS
        return rows.where(F.col("outcome") == "loaded").select(*columns)

    def rejects(self) -> DataFrame:
        """Stored rejects as (file, raw, reason)."""
        rejected = self.pieces().where(F.col("outcome") == "rejected")
        return rejected.select(F.col("source_file").alias("file"), "raw", "reason")

    def stage(self, load_id: str, chosen: DataFrame, record: bool) -> DataFrame:
        """Write the files a load chose, before any data, and read them back.

        Only with ``record`` do they count as processed once the load is published.
        """
        path = f"{self.root}/files/load_id={load_id}"
        chosen.select("path", "file_name").withColumn("recorded", F.lit(record)).write.mode("overwrite").parquet(path)
        return self.spark.read.schema("path string, file_name string").parquet(path)

    def write_load(self, load_id: str, pieces: DataFrame) -> None:
        """Write the pieces of a load, which nobody sees yet; a repeated write replaces its own output.

        Each task sorts its rows by template, so that Parquet's statistics let template filters skip data.
        """
        rows = pieces.withColumn("load_id", F.lit(load_id)).sortWithinPartitions("outcome", "MessageTemplate")
        rows.write.mode("overwrite").partitionBy("outcome").parquet(f"{self.root}/rows/batch={load_id}")

    def publish(self, load_id: str) -> None:
        """Show a load to readers and enter its files in the ledger, both at once."""
        self._note("published", load_id)

    def take_back(self, load_id: str) -> None:
        """Hide exactly what a load added: its rows, rejects and ledger entries.

        What the load had replaced shows again.  Taking a load back twice, or one that was never
        published, changes nothing.
        """
        self._note("taken back", load_id)

    def merge_batches(self) -> None:
        """Rewrite the visible pieces of many small loads as one batch; the table and its loads stay as they are."""
        batches, new = self._loads()[1], self.new_load_id()
        rows = self.pieces().drop("batch").sortWithinPartitions("outcome", "MessageTemplate")
        rows.write.partitionBy("outcome").parquet(f"{self.root}/rows/batch={new}")
        self._note("merged", new, batches)

    def add_rows(self, rows: DataFrame) -> str:
        """Store usage rows that come from no file as a load of their own; returns its id."""
        load_id, missing = self.new_load_id(), F.lit(None).cast("string")
        columns = {"raw": missing, "reason": missing, "piece_no": missing.cast("int"), "source_file": missing, "outcome": F.lit("loaded")}
        self.write_load(load_id, rows.select(*USAGE_LOG_COLUMNS).withColumns(columns))
        self.publish(load_id)
        return load_id

    def archive_requests(self, cutoff: datetime) -> None:
        """Move the requests that ended before ``cutoff`` from the usage table to the archive.

        A request moves with all its rows, under the month of its latest one, or not at all; a row
        without a RequestId is a request of its own, and an unknown time keeps a request.  Both the
        archive and what stays are written first, and one journal entry then switches to them.
        A run that stops before that has changed nothing and can be repeated.
        """
        pieces, run = self.pieces(), self.new_load_id()
        month = lambda time: F.to_date(F.date_trunc("month", time)).alias("month")
        old = lambda time: F.col(time) < F.lit(cutoff)
        with_id = F.col("RequestId").isNotNull()
        requests = pieces.where(with_id & (F.col("outcome") == "loaded")).groupBy("RequestId")
        requests = requests.agg(F.max("Timestamp").alias("_latest"), F.count_if(F.col("Timestamp").isNull()).alias("_untimed"))
        ended = stored(requests.where(old("_latest") & (F.col("_untimed") == 0)).select("RequestId", month("_latest")), "ended-requests")
        # Rows without a request take no part in the join, where they would all meet in one task.
        alone = pieces.where(~with_id).withColumn("month", F.when(old("Timestamp") & (F.col("outcome") == "loaded"), month("Timestamp")))
        dated = pieces.where(with_id).join(ended, "RequestId", "left").unionByName(alone).drop("batch")
        gone = dated.where(F.col("month").isNotNull())
        if gone.isEmpty():
            return
        gone.repartition("month", F.pmod(F.xxhash64("Id"), F.lit(ARCHIVE_FILES))).write.partitionBy("month").parquet(
            f"{self.root}/archive/run={run}"
        )
        stays = dated.where(F.col("month").isNull()).drop("month").sortWithinPartitions("outcome", "MessageTemplate")
        stays.write.partitionBy("outcome").parquet(f"{self.root}/rows/batch={run}")
        self._note("archived", run, self._loads()[1])

    def archived(self) -> DataFrame:
        """The archived usage rows with their ``month``."""
        runs = [e["id"] for e in self._journal() if e["event"] == "archived"]
        rows = self._read("archive", f"{ROWS_DDL}, run string, month date").where(F.col("run").isin(runs))
        return self._visible(rows, self._loads()[0]).select(*USAGE_LOG_COLUMNS, "month")

    def defer_files(self, files: DataFrame) -> None:
        """Remember files (path, file_name) to load once they are closed."""
        files.select("path", "file_name").write.mode("append").parquet(f"{self.root}/deferred")

    def deferred(self) -> DataFrame:
        """The files ever deferred, once each; the ledger tells which of them are loaded."""
        return self._read("deferred", "path string, file_name string").dropDuplicates(["file_name"])


def write_usage_log_jdbc(rows: DataFrame, url: str, table: str, batch_size: int = 1000, **properties: str) -> None:
    """Append usage rows to a database table over JDBC, ``batch_size`` rows per round trip.

    Columns are matched by name, so the table may order them differently.  The target is
    read once first (an empty probe) so that a wrong URL or table fails before any write.
    JDBC appends are at-least-once: a retried task can insert its rows again.
    """
    reader = rows.sparkSession.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    target = reader.load()
    missing = [c for c in rows.columns if c not in target.columns]
    if missing:
        raise ValueError(f"target table lacks columns {missing}")
    writer = rows.select(*target.columns).write.format("jdbc").mode("append")
    writer = writer.option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
