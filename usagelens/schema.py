"""Table layouts shared by the loaders, the views and the reports."""

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# The eight request fields copied out of every payload, in table order.
LIFTED_KEYS = (
    "ActionId",
    "ActionName",
    "ConnectionId",
    "RequestId",
    "RequestPath",
    "SessionId",
    "SourceContext",
    "User",
)

# The usage table: a key, the five envelope fields and the lifted keys.
USAGE_LOG_COLUMNS = (
    "Id",
    "Timestamp",
    "Level",
    "MessageTemplate",
    "Properties",
    "Renderings",
) + LIFTED_KEYS

USAGE_LOG_SCHEMA = StructType(
    [StructField("Id", StringType(), False), StructField("Timestamp", TimestampType())]
    + [StructField(c, StringType()) for c in USAGE_LOG_COLUMNS[2:]]
)

# Column widths of the usage table; a longer value cannot be stored and is rejected.
COLUMN_WIDTHS = {"Level": 50, "MessageTemplate": 200, **{k: 200 for k in LIFTED_KEYS}}

# Templates that the loader drops by default: periodic cache refresh messages.
DEFAULT_IGNORED_TEMPLATES = (
    "Refreshed TokenBlacklistCache",
    "Refreshed InvalidatedTokenCache",
    "Refreshed ServerState",
)

# Columns every audit view starts and ends with.
HEAD_COLUMNS = ("Timestamp", "User", "SessionId")
TAIL_COLUMNS = ("RequestId", "ActionId", "ActionName", "RequestPath", "SourceContext")
