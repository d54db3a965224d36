"""A copy of the usage table without names, tokens and query text."""

from __future__ import annotations

import hashlib
import hmac
import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import user_key
from usagelens.functions.json import mark_numbers, unmark_numbers

SECRET_KEYS = ("User", "Token", "Error", "Project", "Sql", "CompiledQuery")
REMOVED = "removed"
_HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def without_keys(text: str, keys: frozenset[str]) -> str | None:
    """JSON text in which every non-null value of the given lower-case keys is replaced; None if it is not valid JSON."""

    def members(pairs: list) -> dict:
        return {k: REMOVED if v is not None and k.lower() in keys else v for k, v in pairs}

    def no_number(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        value = json.loads(text, object_pairs_hook=members, parse_constant=no_number)
        changed = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    except (ValueError, RecursionError):
        return None
    return _HALF_CHARACTER.sub(lambda m: f"\\u{ord(m[0]):04x}", changed)


def redacted_json(text: Column | str, keys: Sequence[str] = SECRET_KEYS) -> Column:
    """``text`` with the values of ``keys``, in any case and at any depth, replaced; numbers stay as written."""
    lowered = frozenset(k.lower() for k in keys)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else without_keys(t, lowered) for t in texts.to_pylist()], pa.string())

    return unmark_numbers(redacted(mark_numbers(text)))


def pseudonym(value: Column, secret: str) -> Column:
    """A name that only holders of ``secret`` can compute from the value.

    The secret travels with the function and not as a literal, so that it shows in no plan or log.
    """
    key = secret.encode()

    @F.arrow_udf("string")
    def named(values: pa.Array) -> pa.Array:
        known = {v: hmac.new(key, v.encode(), hashlib.sha256).hexdigest()[:32] for v in values.unique().to_pylist() if v is not None}
        return pa.array([known.get(v) for v in values.to_pylist()], pa.string())

    return named(value)


def shareable_usage_log(log: DataFrame, secret: str, keys: Sequence[str] = SECRET_KEYS) -> DataFrame:
    """The usage table with pseudonyms for users and without the payload values that name people or hold queries.

    Users that differ only in case or surrounding space share a pseudonym.  Payloads that are not
    valid JSON become NULL, as nothing can be promised about them.  Every audit view has as many
    rows over the copy as over the table.
    """
    changed = {"User": pseudonym(user_key("User"), secret), **{c: redacted_json(c, keys) for c in ("Properties", "Renderings")}}
    return log.withColumns(changed).select(*log.columns)
