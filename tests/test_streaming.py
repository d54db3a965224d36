"""Log files that a stream sees before they are closed."""

import os

from pyspark.sql import functions as F

from usagelens.sinks.store import UsageStore
from usagelens.streaming.jobs import stream_ingest_logs


def test_a_file_still_being_written_is_loaded_whole_once_it_is_closed(spark, sf001, workdir):
    logs = spark.read.parquet(f"{sf001}/log_files.parquet").where("file_name LIKE '%.log'")
    content = bytes(logs.orderBy(F.length("content").desc()).first()["content"])
    os.mkdir(f"{workdir}/logs")
    store = UsageStore(spark, f"{workdir}/store")

    def run(today):
        columns = "path string, modificationTime timestamp, length long, content binary"
        files = spark.readStream.format("binaryFile").schema(columns).load(f"{workdir}/logs")
        files = files.withColumn("file_name", F.regexp_extract("path", r"([^/]*)$", 1))
        return stream_ingest_logs(spark, files, store, f"{workdir}/checkpoint", today).count()

    with open(f"{workdir}/logs/app-20240501.log", "wb") as file:
        file.write(content[: len(content) // 2])
    assert run("20240501") == 0
    with open(f"{workdir}/logs/app-20240501.log", "wb") as file:
        file.write(content)
    loaded = run("20240502")
    assert loaded > 0
    assert run("20240503") == loaded
    assert store.ledger().count() == 1
