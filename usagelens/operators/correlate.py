"""Correlating the events of one request.

Every request of the audited application writes several events that share a RequestId: a
start, usually a compile or save stage, then a completion or a failure.  The views rebuild
requests with equi-joins on RequestId between filtered slices of the usage table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.schema import HEAD_COLUMNS, TAIL_COLUMNS


def events_of(log: DataFrame, template: str, *columns: str) -> DataFrame:
    """Rows of one event type; with ``columns``, only those columns.

    The equality on MessageTemplate reaches the Parquet scan as a pushed filter, so row
    groups of other event types are skipped when the table is sorted by template.
    """
    rows = log.where(F.col("MessageTemplate") == F.lit(template))
    return rows.select(*columns) if columns else rows


def correlate_requests(
    start: DataFrame,
    required: Sequence[DataFrame] = (),
    optional: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join a request's start rows to its stages on RequestId.

    Each ``required`` stage is inner-joined (a start without it yields no row) and each
    ``optional`` stage left-joined (NULLs when absent).  There is no time bound or ordering,
    NULL keys never match, and repeated stages multiply rows, one row per combination.
    Stage frames should carry RequestId and only the already projected stage fields, so
    that payload text is never shuffled.
    """
    out = start.where(F.col("RequestId").isNotNull())
    for stage in required:
        out = out.join(stage.where(F.col("RequestId").isNotNull()), "RequestId", "inner")
    for stage in optional:
        out = out.join(stage.where(F.col("RequestId").isNotNull()), "RequestId", "left")
    return out


def count_related(outer: DataFrame, inner: DataFrame, counted: str, name: str) -> DataFrame:
    """Add to each outer row the sum of ``counted`` over all inner rows of its RequestId.

    The inner side is aggregated per RequestId before the join (a partial aggregate on the
    map side), so the join meets at most one row per request.  The result is 0, never NULL,
    when no inner row matches or the outer RequestId is NULL.
    """
    totals = (
        inner.where(F.col("RequestId").isNotNull())
        .groupBy("RequestId")
        .agg(F.sum(counted).alias("_total"))
    )
    return outer.join(totals, "RequestId", "left").withColumn(
        name, F.coalesce(F.col("_total"), F.lit(0)).cast("int")
    ).drop("_total")


def view_columns(*own: str) -> list[str]:
    """The column order of an audit view: head context, own columns, tail context."""
    return [*HEAD_COLUMNS, *own, *TAIL_COLUMNS]
