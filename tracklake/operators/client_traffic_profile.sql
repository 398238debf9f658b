-- Daily traffic per sender address over all collectors.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM collector_events ORDER BY event_id)
SELECT client_ip, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day,
       COUNT(*) FILTER (WHERE kind = 'message') AS messages,
       COALESCE(SUM(octet_length(payload)) FILTER (WHERE kind = 'message'), 0) AS bytes,
       COUNT(*) FILTER (WHERE kind = 'connect') AS connects,
       COUNT(DISTINCT collector) AS collectors
FROM e WHERE client_ip IS NOT NULL
GROUP BY ALL
