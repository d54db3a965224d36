-- Event types with volume, time span, distinct requests and users.
SELECT MessageTemplate, COUNT(*) AS "rows", MIN("Timestamp") AS first_seen, MAX("Timestamp") AS last_seen,
       COUNT(DISTINCT RequestId) AS requests, COUNT(DISTINCT "User") AS users
FROM usage_log GROUP BY MessageTemplate
