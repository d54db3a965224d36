-- Groups of rows equal in every column but Id (NULLs equal).
SELECT MIN(Id) AS min_id, "Timestamp", MessageTemplate, RequestId, COUNT(*) AS copies
FROM usage_log
GROUP BY "Timestamp", Level, MessageTemplate, Properties, Renderings, ActionId, ActionName, ConnectionId,
         RequestId, RequestPath, SessionId, SourceContext, "User"
HAVING COUNT(*) >= 2
