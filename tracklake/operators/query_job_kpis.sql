-- SQL engine KPIs at 2026-11-15 12:00 UTC among the first 500 listed jobs.
WITH first AS (SELECT * FROM query_jobs ORDER BY list_position, job_id LIMIT 500),
     w AS (SELECT upper(job_state) AS st, (end_time - start_time) / 1000.0 AS secs FROM first
           WHERE start_time >= epoch_ms(TIMESTAMPTZ '2026-11-08 12:00:00+00')
             AND start_time <= epoch_ms(TIMESTAMPTZ '2026-11-15 12:00:00+00'))
SELECT COUNT(*) AS total_jobs,
       COALESCE(round(100.0 * COUNT(*) FILTER (WHERE st = 'COMPLETED') / NULLIF(COUNT(*), 0), 2), 0.0) AS query_success,
       COUNT(*) FILTER (WHERE st IN ('FAILED', 'CANCELLED')) AS failed_jobs,
       COALESCE(round(AVG(secs) FILTER (WHERE st = 'COMPLETED' AND secs >= 0.1 AND secs <= 600), 3), 0.0) AS query_time
FROM w
