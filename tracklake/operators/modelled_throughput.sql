-- Modelled storage and cluster speeds at 2026-11-15 12:00 UTC (hour factor 1.5).
WITH t AS (SELECT size,
                  CASE WHEN lower(bucket) LIKE '%bronze%' OR lower(bucket) LIKE '%raw%' OR lower(bucket) LIKE '%landing%' THEN 'bronze'
                       WHEN lower(bucket) LIKE '%warehouse%' OR lower(bucket) LIKE '%processed%' OR lower(bucket) LIKE '%curated%' THEN 'warehouse'
                  END AS tier
           FROM bucket_objects),
g AS (SELECT COALESCE(round(SUM(size) FILTER (WHERE tier = 'bronze') / 1073741824.0, 6), 0.0)
           + COALESCE(round(SUM(size) FILTER (WHERE tier = 'warehouse') / 1073741824.0, 6), 0.0) AS g FROM t),
latest AS (SELECT line FROM service_logs WHERE source = 'cluster_status' AND captured_at <= TIMESTAMPTZ '2026-11-15 12:00:00+00'
           ORDER BY captured_at DESC, line_no DESC, line_id DESC LIMIT 1),
c AS (SELECT CASE WHEN json_valid(line) THEN COALESCE(TRY_CAST(json_extract(line, '$.cores') AS INTEGER), 0) ELSE 0 END AS cores,
             CASE WHEN json_valid(line) THEN COALESCE(len(list_filter(CAST(json_extract(line, '$.workers[*].state') AS VARCHAR[]),
                                                          lambda s: s = '"ALIVE"' OR s = 'ALIVE')), 0) ELSE 0 END AS alive
      FROM latest)
SELECT CASE WHEN g.g > 0 THEN round(least(150 * g.g, 2000) * 1.5, 2) ELSE 0.0 END AS minio_read_speed,
       CASE WHEN g.g > 0 THEN round(least(75 * g.g, 1000) * 1.5, 2) ELSE 0.0 END AS minio_write_speed,
       CASE WHEN COALESCE(c.cores, 0) > 0 AND COALESCE(c.alive, 0) > 0 THEN round(c.cores * c.alive * 50.0, 2) ELSE 0.0 END AS spark_read_speed,
       CASE WHEN COALESCE(c.cores, 0) > 0 AND COALESCE(c.alive, 0) > 0 THEN round(c.cores * c.alive * 25.0, 2) ELSE 0.0 END AS spark_write_speed
FROM g LEFT JOIN c ON true
