-- Request and event type pairs logged more than once.
SELECT RequestId, MessageTemplate, COUNT(*) AS copies, MIN("Timestamp") AS first_seen, MAX("Timestamp") AS last_seen
FROM usage_log WHERE RequestId IS NOT NULL AND MessageTemplate IS NOT NULL
GROUP BY RequestId, MessageTemplate HAVING COUNT(*) > 1
