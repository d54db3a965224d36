import pyarrow as pa

from usagelens.llm.storage import documents


def test_python_holds_few_texts_at_a_time(spark, workdir):
    # Made-up texts of a megabyte each, all in one task of a session without settings of its own.
    session = spark.newSession()
    session.range(0, 30, 1, 1).selectExpr("id AS doc_id", "repeat('ab ', 350000) AS text").write.parquet(f"{workdir}/documents.parquet")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")

    sizes = documents(session, workdir).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    rows = [r["n"] for r in sizes.collect()]
    assert sum(rows) == 30 and max(rows) <= 5
