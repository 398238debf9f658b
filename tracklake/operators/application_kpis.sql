-- Cluster application KPIs at 2026-11-15 12:00 UTC over the past 7 days.
WITH a AS (SELECT attempts[1] AS f, attempts[len(attempts)] AS l FROM spark_apps WHERE len(attempts) > 0),
     w AS (SELECT *, (l.end_time - l.start_time) / 1000.0 AS secs, COALESCE(l.completed, false) AS done FROM a
           WHERE f.start_time >= epoch_ms(TIMESTAMPTZ '2026-11-08 12:00:00+00')
             AND f.start_time <= epoch_ms(TIMESTAMPTZ '2026-11-15 12:00:00+00'))
SELECT COUNT(*) AS total_apps,
       COALESCE(round(100.0 * COUNT(*) FILTER (WHERE done) / NULLIF(COUNT(*), 0), 2), 0.0) AS proexecjob_success,
       COALESCE(round(AVG(secs) FILTER (WHERE done AND secs >= 1 AND secs <= 7200), 2), 0.0) AS proexec_job_time
FROM w
