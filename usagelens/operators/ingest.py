"""From framed pieces to usage rows: parse, validate, lift, filter and normalise.

The steps run in this order, all as JVM-side expressions in one stage:

1. ``parse_envelope``: record text -> the five envelope fields; keys match in any case.
2. ``classify``: a reason for every piece that cannot become a usage row (rejects).
3. ``lift_properties``: eight request fields copied out of the payload.
4. ``classify_pieces``: exact matches of ignored templates are dropped (NULL kept).
5. ``blank_to_null``: empty or white-space-only values become NULL.
6. ``conform_usage_log``: a new unique Id and the usage table's columns.

A record with an ignored template but a bad payload is still a reject, and the ignore list
sees the template before blanks become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import null_if_blank
from usagelens.functions.json import mark_numbers, unmark_numbers
from usagelens.schema import COLUMN_WIDTHS, DEFAULT_IGNORED_TEMPLATES, LIFTED_KEYS, USAGE_LOG_COLUMNS
from usagelens.sources.framing import RECORD, STRAY

ENVELOPE_KEYS = ("Timestamp", "Level", "MessageTemplate", "Properties", "Renderings")

# Outcome of every piece of input.
LOADED = "loaded"
IGNORED = "ignored"
REJECTED = "rejected"


def envelope_value(m: Column, key: str) -> Column:
    """The value of ``key`` in the record map, the exact spelling first, then any case."""
    lowered = key.lower()
    any_case = F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == F.lit(lowered)))
    return F.coalesce(m[key], F.get(any_case, 0))


def parse_envelope(records: DataFrame, text: str = "text") -> DataFrame:
    """Add the envelope fields of each record's JSON text.

    ``_parsed`` is NULL when the text is not a JSON object.  Properties and Renderings stay
    JSON text; ``Timestamp`` becomes the instant with the written offset applied
    (``_ts_text`` keeps the text).  Other top-level keys are dropped.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    raw = F.col(text)
    # An empty object after the record shows that nothing else follows it: a parser stops at the end of the first value.
    both = F.from_json(F.concat(F.lit("["), mark_numbers(raw), F.lit(",{}]")), "array<map<string,string>>", strict)
    alone = (F.size(both) == 2) & (F.size(F.get(both, F.lit(1))) == 0)
    parsed = records.withColumn("_both", both).withColumn("_parsed", F.when(alone, F.get("_both", F.lit(0)))).drop("_both")
    values = [unmark_numbers(envelope_value(F.col("_parsed"), key)).alias("_ts_text" if key == "Timestamp" else key) for key in ENVELOPE_KEYS]
    # The text of a payload does not tell an object from a string that spells one.  Only if the record has
    # a string of that name, at whatever depth, is it parsed again for the type.
    typed = envelope_value(F.from_json(raw, "map<string,variant>", strict), "Properties")
    is_object = F.when(~F.col("Properties").startswith("{"), F.lit(False)).when(~raw.rlike(r'(?i)"properties"\s*:\s*"'), F.lit(True))
    is_object = is_object.otherwise(F.coalesce(F.schema_of_variant(typed).startswith("OBJECT"), F.lit(False)))
    parsed = parsed.select("*", *values).withColumn("_payload_is_object", is_object)
    return parsed.withColumn("Timestamp", F.col("_ts_text").try_cast("timestamp"))


def lift_properties(df: DataFrame, keys: Sequence[str] = LIFTED_KEYS) -> DataFrame:
    """Copy top-level payload keys into string columns, the payload left whole.

    Keys are case-sensitive; an absent key gives NULL and non-strings become JSON text.
    One ``json_tuple`` parses the payload once for all keys.
    """
    others = [c for c in df.columns if c not in keys]
    lifted = F.json_tuple(F.col("Properties"), *keys)
    out = df.select(*others, lifted)
    return out.toDF(*others, *keys)


def _too_wide() -> Column:
    checks = [F.coalesce(F.length(F.col(c)) > w, F.lit(False)) for c, w in COLUMN_WIDTHS.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def reject_reason() -> Column:
    """Why a piece cannot become a usage row, or NULL when it can.

    Needs the envelope and the lifted columns.  Stray text and an unclosed last object are
    rejects by kind; records are checked for JSON validity, a readable Timestamp, an object
    payload and the column widths.
    """
    kind = F.col("kind")
    return (
        F.when(kind == STRAY, F.lit("text outside records"))
        .when(kind != RECORD, F.lit("unclosed last record"))
        .when(F.col("_parsed").isNull(), F.lit("not a JSON object"))
        .when(F.col("_ts_text").isNull(), F.lit("missing Timestamp"))
        .when(F.col("Timestamp").isNull(), F.lit("unreadable Timestamp"))
        .when(F.col("Properties").isNull(), F.lit("Properties missing or null"))
        .when(~F.col("_payload_is_object"), F.lit("Properties is not an object"))
        .when(_too_wide(), F.lit("value longer than its column"))
    )


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Empty or white-space-only string values become NULL; others are not trimmed."""
    targets = set(columns) if columns is not None else {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    return df.select(*[null_if_blank(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def conform_usage_log(df: DataFrame) -> DataFrame:
    """Give every row a new unique Id and keep the usage table's columns in order."""
    return df.withColumn("Id", F.expr("uuid()")).select(*USAGE_LOG_COLUMNS)


def classify_pieces(
    pieces: DataFrame, ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES
) -> DataFrame:
    """Every framed piece with its ``outcome`` (loaded, ignored, rejected) and usage fields.

    Keeps ``file_name``, ``piece_no``, ``kind`` and ``text`` next to the parsed fields, and
    a ``reason`` for rejects.  Values are already blank-to-NULL; no Id is given yet.
    """
    parsed = lift_properties(parse_envelope(pieces))
    reason = reject_reason()
    t = F.col("MessageTemplate")
    outcome = (
        F.when(reason.isNotNull(), F.lit(REJECTED))
        .when(t.isNotNull() & t.isin(list(ignored)), F.lit(IGNORED))
        .otherwise(F.lit(LOADED))
    )
    out = parsed.select("*", reason.alias("reason"), outcome.alias("outcome"))
    blanks = ["Level", "MessageTemplate", "Properties", "Renderings", *LIFTED_KEYS]
    return blank_to_null(out, blanks).drop("_parsed", "_ts_text", "_payload_is_object")


def usage_rows(classified: DataFrame) -> DataFrame:
    """The loaded rows of classified pieces, as usage table rows with a new unique Id."""
    return conform_usage_log(classified.where(F.col("outcome") == LOADED))


def ingest_records(records: DataFrame, ignored: Sequence[str] = DEFAULT_IGNORED_TEMPLATES) -> DataFrame:
    """Usage rows from a frame of record texts (``file_name``, ``record``), rejects dropped.

    For sources that already hold one record per row, such as line-delimited files read
    with ``spark.read.text``.
    """
    pieces = records.select(
        "file_name", F.lit(RECORD).alias("kind"), F.col("record").alias("text")
    )
    return usage_rows(classify_pieces(pieces, ignored))
