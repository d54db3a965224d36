-- Export project creations with their context columns.
SELECT "Timestamp", "User", SessionId, RequestId, ActionId, ActionName, RequestPath, SourceContext
FROM usage_log WHERE MessageTemplate = 'Creating REDCap Project. Project:{Project}'
