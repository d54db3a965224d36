"""JSON payload access.

A payload is parsed once per row into a VARIANT with ``parse_payload`` and every field is
read from that value, so no expression re-parses the text.  Paths follow the usual
``$.a.b[0]`` form: keys are case-sensitive, indexes start at zero and a missing key or
index gives NULL.

A VARIANT keeps numbers by value, so ``1.50`` and ``1e3`` would come back as ``1.5`` and ``1000.0``.
Numbers that this would change are therefore turned into marked strings before parsing, and the
mark is taken off again when a value is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A character that Unicode reserves for use inside a program, so no text holds it.
NUMBER_MARK = "\ufdd0"
# A number that parsing would write differently: with a fraction or exponent, very long, or minus zero.
_CHANGEABLE = r'(?:"\s*:|[\[,])\s*(?:-?\d+[.eE]|-?\d{38}|-0)'
# From one number to the next: anything but digits and quotes, or whole strings.  Possessive, so that long texts need no stack.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'


def mark_numbers(text: Column | str) -> Column:
    """JSON text in which numbers that parsing would rewrite are marked strings."""
    text = _col(text)
    return F.when(text.rlike(_CHANGEABLE), F.regexp_replace(text, _NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')).otherwise(text)


def unmark_numbers(text: Column) -> Column:
    """Undo ``mark_numbers`` in JSON text, or in the text of a single value."""
    plain = F.regexp_replace(text, f'"{NUMBER_MARK}([^"]*)"|^{NUMBER_MARK}', "$1")
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), plain).otherwise(text)


def parse_payload(text: Column | str = "Properties") -> Column:
    """Parse JSON text into a VARIANT; unparsable text gives NULL."""
    return F.try_parse_json(mark_numbers(text))


def _kind(sub: Column) -> Column:
    # schema_of_variant spells containers as OBJECT<...> and ARRAY<...>.
    return F.schema_of_variant(sub)


def is_json_object(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object."""
    sub = F.try_variant_get(v, path, "variant")
    return F.coalesce(_kind(sub).startswith("OBJECT"), F.lit(False))


def is_json_array(v: Column, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON array."""
    sub = F.try_variant_get(v, path, "variant")
    return F.coalesce(_kind(sub).startswith("ARRAY"), F.lit(False))


def json_scalar(v: Column, path: str) -> Column:
    """The scalar at ``path`` as text: strings decoded, numbers as written, booleans.

    Objects, arrays, JSON null and missing paths give NULL.  The type of the value is only
    inspected when its text could be a container, which keeps the common case cheap.
    """
    text = F.try_variant_get(v, path, "string")
    text = F.when(text.startswith(NUMBER_MARK), F.substring(text, 2, 100_000)).otherwise(text)
    sub = F.try_variant_get(v, path, "variant")
    maybe_container = text.startswith("{") | text.startswith("[")
    return F.when(~maybe_container, text).when(
        ~(_kind(sub).startswith("OBJECT") | _kind(sub).startswith("ARRAY")), text
    )


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, decoded; NULL for any other type."""
    sub = F.try_variant_get(v, path, "variant")
    text = F.try_variant_get(v, path, "string")
    return F.when((_kind(sub) == "STRING") & ~text.startswith(NUMBER_MARK), text)


def json_fragment(v: Column, path: str) -> Column:
    """The object or array at ``path`` as JSON text; NULL for scalars, null or missing."""
    sub = F.try_variant_get(v, path, "variant")
    kind = _kind(sub)
    return F.when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), unmark_numbers(F.to_json(sub)))


def json_array(v: Column, path: str) -> Column:
    """The array at ``path`` as ARRAY<VARIANT>; NULL when it is missing or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def json_member_count(v: Column, path: str) -> Column:
    """Elements of the array at ``path``, nulls included; 0 when it is not an array."""
    arr = json_array(v, path)
    return F.when(arr.isNotNull(), F.size(arr)).otherwise(F.lit(0))
