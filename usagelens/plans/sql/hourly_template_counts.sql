-- Rows per one-hour UTC window and event type.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "Timestamp"))) AS window_start, MessageTemplate,
       COUNT(*) AS "rows"
FROM usage_log WHERE "Timestamp" IS NOT NULL GROUP BY ALL
