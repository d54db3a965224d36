"""Value coercions and derived fields used by the views and reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from usagelens import templates as T

# A GUID: 8-4-4-4-12 hex digits, optionally wrapped in one pair of braces.
_GUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
# Empty or made only of white space, Unicode-aware (tabs and no-break spaces included).
_BLANK = r"(?U)^\s*$"
# The "unset" date written by the application.
_MIN_DATE = "0001-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def guid(text: Column | str) -> Column:
    """A GUID in lower case without braces; NULL for anything else."""
    t = _col(text)
    return (
        F.when(t.rlike(f"^{_GUID}$"), F.lower(t))
        .when(t.rlike(f"^\\{{{_GUID}\\}}$"), F.lower(F.substring(t, 2, 36)))
    )


def bounded(text: Column | str, width: int) -> Column:
    """The first ``width`` characters of the text."""
    return F.substring(_col(text), 1, width)


def to_int(text: Column | str) -> Column:
    """An integer, or a string holding one, as INT; anything else gives NULL."""
    return _col(text).try_cast("int")


def to_bool(text: Column | str) -> Column:
    """A JSON boolean (or its text) as BOOLEAN; anything else gives NULL."""
    t = F.lower(_col(text))
    return F.when(t.isin("true", "1"), F.lit(True)).when(t.isin("false", "0"), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for an empty or white-space-only value."""
    return _col(c).rlike(_BLANK)


def null_if_blank(c: Column | str) -> Column:
    """NULL for an empty or white-space-only value; other values are not trimmed."""
    col = _col(c)
    return F.when(~col.rlike(_BLANK), col)


def wall_clock(text: Column | str) -> Column:
    """A date-time as written, any offset dropped (TIMESTAMP_NTZ); NULL when unreadable."""
    return _col(text).try_cast("timestamp_ntz")


def null_if_min_date(ts: Column) -> Column:
    """NULL for the application's unset date 0001-01-01T00:00:00."""
    return F.when(ts != F.lit(_MIN_DATE).cast("timestamp_ntz"), ts)


def resolve_date_range(p1: Column, p2: Column) -> tuple[Column, Column]:
    """(start, end) of a date range given as one or two parameters; a lone date is the end."""
    return F.when(p2.isNotNull(), p1), F.coalesce(p2, p1)


def request_outcome(error: Column, fail_ts: Column, done_ts: Column) -> tuple[Column, Column]:
    """(Success, end time): success unless a failure carries error text; a failure's time wins."""
    return error.isNull(), F.coalesce(fail_ts, done_ts)


def elapsed(start: Column, end: Column, ms_per_unit: int = 100) -> Column:
    """Milliseconds from start to end divided by ``ms_per_unit``, half away from zero, 1 decimal.

    Milliseconds count boundaries: both instants are truncated to the millisecond first.
    The default unit of 100 ms reproduces the audit views' QueryExecutionTimeInSeconds,
    which is ten times the real seconds; pass 1000 for seconds.
    """
    ms = (F.unix_millis(end) - F.unix_millis(start)).cast("decimal(20,0)")
    return F.round(ms / F.lit(ms_per_unit).cast("decimal(10,0)"), 1).cast("decimal(18,1)")


def denied_user(error: Column) -> Column:
    """The account named by a refusal message: text before the not-a-user marker, trimmed."""
    marker = T.NOT_A_USER_MARKER
    name = trim_space(F.regexp_extract(error, f"(?is)^(.*?){marker}", 1))
    found = error.rlike(f"(?is){marker}")
    return F.when(found & (name != ""), name)


def urn_query_id(urn: Column) -> Column:
    """The id inside a saved-query URN: text after the prefix up to the last colon, trimmed."""
    prefix = T.QUERY_URN_PREFIX
    value = trim_space(F.regexp_extract(urn, f"(?is){prefix}(.*):", 1))
    found = urn.rlike(f"(?is){prefix}.*:")
    return F.when(found & (value != ""), value)


def user_key(user: Column | str = "User") -> Column:
    """A user folded for comparison: trimmed of white space and lower-cased; NULL if empty."""
    key = F.lower(trim_space(user))
    return F.when(key != "", key)


def trim_space(c: Column | str) -> Column:
    """The value without surrounding white space, Unicode-aware (tabs included)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def fold_term(term: Column | str) -> Column:
    """A search term in Unicode NFC, lower-cased, trimmed, inner white space runs as one space.

    Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched pandas UDF;
    the rest stays JVM-side.
    """
    t = trim_space(F.regexp_replace(F.lower(_nfc(_col(term))), r"(?U)\s+", " "))
    return F.when(t != "", t)
