-- Scheduler KPIs at 2026-11-15 12:00 UTC over the latest 100 runs of the past 7 days.
WITH recent AS (
  SELECT * FROM workflow_runs
  WHERE start_date >= TIMESTAMPTZ '2026-11-08 12:00:00+00' AND start_date <= TIMESTAMPTZ '2026-11-15 12:00:00+00'
  ORDER BY start_date DESC, run_id DESC LIMIT 100),
     k AS (SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 60000000.0 AS minutes FROM recent)
SELECT COUNT(*) AS total_runs,
       COALESCE(round(100.0 * COUNT(*) FILTER (WHERE state = 'success') / NULLIF(COUNT(*), 0), 2), 0.0) AS proexec_success,
       COALESCE(round(AVG(minutes) FILTER (WHERE state = 'success' AND minutes > 0 AND minutes < 1440), 2), 0.0) AS proexec_time
FROM k
