"""Audit views kept as tables and brought up to date by the requests that a load touches.

Layout under ``root``:

* ``views/<name>/refresh=<n>/`` -- the rows of a view that refresh ``n`` wrote.
* ``touched/refresh=<n>/`` -- the requests whose earlier rows that refresh replaces.
* ``journal/`` -- one small file for each finished refresh, with the loads it took in.

Each refresh writes only the touched requests' rows, so its cost follows the load and not the table.
All views switch to it with the one file that enters it in the journal.  A refresh that stops before
that is not seen by anybody, and the next one overwrites what it left.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from usagelens.plans.views import VIEWS
from usagelens.session import stored

View = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredViews:
    """Stored copies of ``views``, each a function of the usage table."""

    spark: SparkSession
    root: str
    views: Mapping[str, View] = field(default_factory=lambda: VIEWS)

    def _journal(self) -> list:
        try:
            return self.spark.read.schema("refresh int, loads array<string>").parquet(f"{self.root}/journal").collect()
        except AnalysisException:
            return []

    def loads(self) -> set[str]:
        """The loads that the stored views contain."""
        return {load for entry in self._journal() for load in entry["loads"]}

    def _at(self, name: str, refresh: int) -> DataFrame:
        """The stored view after a refresh: of each request, the rows of the last refresh that touched it."""
        rows = self.spark.read.parquet(f"{self.root}/views/{name}").where(F.col("refresh") <= refresh)
        touched = self.spark.read.parquet(f"{self.root}/touched").where(F.col("refresh") <= refresh)
        last = touched.groupBy("RequestId").agg(F.max("refresh").alias("_last"))
        return rows.join(last, "RequestId", "left").where(F.col("_last").isNull() | (F.col("refresh") == F.col("_last")))

    def read(self, name: str) -> DataFrame:
        """The stored view as it stands, with the view's own columns in order."""
        newest = max(entry["refresh"] for entry in self._journal())
        own = [c for c in self.spark.read.parquet(f"{self.root}/views/{name}").columns if c != "refresh"]
        return self._at(name, newest).select(*own)

    def _write(self, refresh: int, log: DataFrame, touched: DataFrame, loads: list[str]) -> None:
        touched.write.mode("overwrite").parquet(f"{self.root}/touched/refresh={refresh}")
        for name, view in self.views.items():
            view(log).write.mode("overwrite").parquet(f"{self.root}/views/{name}/refresh={refresh}")
        names = F.array(*map(F.lit, loads)).cast("array<string>")
        entry = self.spark.range(0, 1, 1, 1).select(F.lit(refresh).alias("refresh"), names.alias("loads"))
        entry.write.mode("append").parquet(f"{self.root}/journal")

    def build(self, log: DataFrame, loads: list[str] | None = None) -> None:
        """Store every view over ``log``, unless this has been done before."""
        if not self._journal():
            self._write(0, log, log.select("RequestId").limit(0), loads or [])

    def refresh(self, log: DataFrame, batch: DataFrame, loads: list[str]) -> DataFrame:
        """Take in ``batch``, the rows of ``loads``, and tell what changed in each view.

        ``log`` is the usage table without the batch.  The requests of the batch are computed anew from
        all their rows, so stages that arrive late correct them.  Rows without a RequestId belong to no
        other row and are added.  The result counts repeated rows: view_name, rows_before, rows_after,
        rows_removed and rows_added.
        """
        before = after = max(entry["refresh"] for entry in self._journal())
        batch = stored(batch, "refresh-batch")
        if not batch.isEmpty():
            after += 1
            touched = stored(batch.where(F.col("RequestId").isNotNull()).select("RequestId").distinct(), "touched-requests")
            # Every view reads these rows several times.
            rows = log.join(touched, "RequestId", "left_semi").select(*batch.columns).unionByName(batch)
            self._write(after, stored(rows, "touched-rows"), touched, loads)
        return reduce(DataFrame.unionByName, (self._changes(name, before, after) for name in self.views))

    def _changes(self, name: str, before: int, after: int) -> DataFrame:
        """How many rows a view had and has, and how many went and came between two neighbouring refreshes."""
        old, new = self._at(name, before), self._at(name, after)
        count = lambda rows, column: rows.agg(F.count(F.lit(1)).alias(column))
        # Rows of requests that the refresh didn't touch are the same before and after.
        touched = self.spark.read.parquet(f"{self.root}/touched").where((F.col("refresh") > before) & (F.col("refresh") <= after))
        gone = old.join(touched.select("RequestId"), "RequestId", "left_semi").withColumn("_n", F.lit(-1))
        came = new.where(F.col("refresh") > before).withColumn("_n", F.lit(1))
        own = [c for c in old.columns if c not in ("refresh", "_last")]
        balance = gone.unionByName(came).groupBy(*own).agg(F.sum("_n").alias("_n"))
        moved = balance.agg(F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("rows_removed"), F.sum(F.greatest("_n", F.lit(0))).alias("rows_added"))
        parts = [count(old, "rows_before"), count(new, "rows_after"), moved]
        both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_before", "rows_after", "rows_removed", "rows_added")]
        return both.agg(*sums).select(F.lit(name).alias("view_name"), "*")
