-- Success rate and bounded mean duration per source at every 20-minute tick (direct window per tick).
WITH ticks AS (SELECT range AS tick FROM range(TIMESTAMPTZ '2026-09-01 00:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:01+00', INTERVAL 20 MINUTE)),
a AS (SELECT start_date AS s, state = 'success' AS ok,
             CASE WHEN state = 'success' AND epoch_us(end_date) - epoch_us(start_date) > 0
                       AND epoch_us(end_date) - epoch_us(start_date) < 86400000000
                  THEN epoch_us(end_date) - epoch_us(start_date) END AS d, 60000000.0 AS unit
      FROM workflow_runs WHERE start_date IS NOT NULL),
sp AS (SELECT make_timestamptz(attempts[1].start_time * 1000) AS s, COALESCE(attempts[len(attempts)].completed, false) AS ok,
              attempts[len(attempts)].end_time - attempts[len(attempts)].start_time AS ms
       FROM spark_apps WHERE len(attempts) > 0 AND attempts[1].start_time IS NOT NULL),
s2 AS (SELECT s, ok, CASE WHEN ok AND ms >= 1000 AND ms <= 7200000 THEN ms END AS d, 1000.0 AS unit FROM sp),
q AS (SELECT make_timestamptz(start_time * 1000) AS s, upper(job_state) = 'COMPLETED' AS ok,
             CASE WHEN upper(job_state) = 'COMPLETED' AND end_time - start_time >= 100
                       AND end_time - start_time <= 600000 THEN end_time - start_time END AS d, 1000.0 AS unit
      FROM query_jobs),
rows AS (SELECT 'airflow' AS source, s, ok, d, unit FROM a UNION ALL SELECT 'spark', s, ok, d, unit FROM s2
         UNION ALL SELECT 'dremio', s, ok, d, unit FROM q),
srcs AS (SELECT * FROM (VALUES ('airflow'), ('spark'), ('dremio')) t(source))
SELECT t.tick, srcs.source, COUNT(r.s) AS total,
       CASE WHEN COUNT(r.s) > 0 THEN round(100.0 * COUNT(*) FILTER (WHERE r.ok) / COUNT(r.s), 2) ELSE 0.0 END AS success_rate,
       COALESCE(CASE WHEN srcs.source = 'dremio' THEN round(SUM(r.d) / COUNT(r.d) / MAX(r.unit), 3)
                     ELSE round(SUM(r.d) / COUNT(r.d) / MAX(r.unit), 2) END, 0.0) AS mean_duration
FROM ticks t CROSS JOIN srcs
LEFT JOIN rows r ON r.source = srcs.source AND r.s >= t.tick - INTERVAL 7 DAY AND r.s <= t.tick
GROUP BY t.tick, srcs.source
