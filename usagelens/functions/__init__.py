"""Column functions: JSON payload access and value coercions, all JVM-side expressions."""

from usagelens.functions.json import (
    is_json_array,
    is_json_object,
    json_array,
    json_fragment,
    json_member_count,
    json_scalar,
    json_string,
    parse_payload,
)
from usagelens.functions.values import (
    bounded,
    denied_user,
    elapsed,
    fold_term,
    guid,
    is_blank,
    null_if_blank,
    null_if_min_date,
    request_outcome,
    resolve_date_range,
    to_bool,
    to_int,
    trim_space,
    urn_query_id,
    user_key,
    wall_clock,
)

__all__ = [
    "bounded",
    "denied_user",
    "elapsed",
    "fold_term",
    "guid",
    "is_blank",
    "is_json_array",
    "is_json_object",
    "json_array",
    "json_fragment",
    "json_member_count",
    "json_scalar",
    "json_string",
    "null_if_blank",
    "null_if_min_date",
    "parse_payload",
    "request_outcome",
    "resolve_date_range",
    "to_bool",
    "to_int",
    "trim_space",
    "urn_query_id",
    "user_key",
    "wall_clock",
]
