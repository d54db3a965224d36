"""Joining each row with what was in force at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, marks: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Add to each row the ``value`` of its key's latest mark that is no later than the row.

    Both inputs have ``key`` and the timestamp ``at``; ``marks`` also has the struct ``value`` and one
    row for each key and time.  Rows without an earlier mark, or with a NULL key or time, get NULL.
    A task sorts one day of a key at most; between days only the last mark of each is carried on.
    """
    timed = F.col(key).isNotNull() & F.col(at).isNotNull()
    known = rows.where(timed).withColumn("_row", F.lit(True))
    both = known.unionByName(marks.where(timed).select(key, at, value), allowMissingColumns=True).withColumn("_day", F.to_date(at))
    so_far = Window.partitionBy(key, "_day").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = both.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).where("_row")
    days = both.groupBy(key, "_day").agg(F.max(F.when(F.col(value).isNotNull(), F.struct(at, value))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier)[value].alias("_before"))
    found = same_day.join(days, [key, "_day"]).withColumn(value, F.coalesce(value, "_before"))
    return found.select(*rows.columns, value).unionByName(rows.where(~timed), allowMissingColumns=True)
