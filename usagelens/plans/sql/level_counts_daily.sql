-- Rows per UTC day and level.
SELECT CAST(timezone('UTC', "Timestamp") AS DATE) AS day, Level, COUNT(*) AS "rows"
FROM usage_log WHERE "Timestamp" IS NOT NULL
GROUP BY ALL
