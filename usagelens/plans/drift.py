"""Changes in the shape of logged payloads."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
_ROOT = "$"


def value_paths(text: str | None) -> list[tuple[str, str]]:
    """The distinct (path, type) of every value in a JSON object, itself included; none for any other text.

    Keys are written as they are and each array level as ``[]``, as in ``$.DTO.Panels[].Index``.
    """

    def no_number(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        value = json.loads(text or "", parse_constant=no_number)
    except (ValueError, RecursionError):
        return []
    if not isinstance(value, dict):
        return []
    found, open_ = set(), [(_ROOT, value)]
    while open_:
        path, value = open_.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_ += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]
    return sorted(found)


def payload_schema_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Paths and types that the payloads of a template have on one side only: ``new`` or ``gone``.

    Both sides are usage rows.  Templates that only one side has are left out, as are payloads that
    are no JSON objects.  ``share`` is the part of that side's rows of the template with such a value.
    """

    @F.arrow_udf("array<struct<path: string, type: string>>")
    def paths(texts: pa.Array) -> pa.Array:
        named = [[{"path": path, "type": kind} for path, kind in value_paths(text)] for text in texts.to_pylist()]
        return pa.array(named, pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())])))

    def counted(rows: DataFrame, side: str) -> DataFrame:
        values = rows.where(F.col("MessageTemplate").isNotNull()).select("MessageTemplate", F.inline(paths("Properties")))
        return values.groupBy("MessageTemplate", "path", "type").agg(F.count(F.lit(1)).alias(side))

    both = counted(before, "_before").join(counted(after, "_after"), ["MessageTemplate", "path", "type"], "full")
    # Every payload has itself as a value, so these counts are the rows of a template.
    rows = both.where((F.col("path") == _ROOT) & F.col("_before").isNotNull() & F.col("_after").isNotNull())
    rows = rows.select("MessageTemplate", F.col("_before").alias("_rows_before"), F.col("_after").alias("_rows_after"))
    new = F.col("_before").isNull()
    changed = both.where((F.col("path") != _ROOT) & (new | F.col("_after").isNull())).join(rows, "MessageTemplate")
    records = F.coalesce("_before", "_after")
    return changed.select(
        "MessageTemplate",
        "path",
        "type",
        F.when(new, "new").otherwise("gone").alias("change"),
        records.alias("records"),
        (records / F.when(new, F.col("_rows_after")).otherwise(F.col("_rows_before"))).alias("share"),
    )
