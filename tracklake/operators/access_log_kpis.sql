-- Proxy KPIs at 2026-11-15 12:00 UTC over the last 1,000 lines of the first active candidate log.
WITH l AS (SELECT line_id, file, line_no, regexp_replace(line, '^[\s\x1c-\x1f\xa0]+|[\s\x1c-\x1f\xa0]+$', '', 'g') AS t
           FROM service_logs WHERE source = 'access' AND captured_at <= TIMESTAMPTZ '2026-11-15 12:00:00+00'
             AND file IN ('proxy/access.log', 'proxy/access_json.log')),
p AS (SELECT line_id, file, line_no, t = '' AS blank,
             CASE WHEN t = '' THEN NULL
                  WHEN starts_with(t, '{') AND suffix(t, '}') AND json_valid(t) THEN
                       CASE WHEN json_type(t, '$.status') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.status') AS INTEGER) END
                  ELSE TRY_CAST(NULLIF(regexp_extract(t, '" ([0-9]{3}) ', 1), '') AS INTEGER) END AS status,
             CASE WHEN t = '' THEN NULL
                  WHEN starts_with(t, '{') AND suffix(t, '}') AND json_valid(t) THEN
                       CASE WHEN json_type(t, '$.response_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(t, '$.response_time') AS DOUBLE) END
                  WHEN NOT (starts_with(t, '{') AND suffix(t, '}')) THEN TRY_CAST(NULLIF(regexp_extract(t, '([0-9]+\.[0-9]+)$', 1), '') AS DOUBLE) END AS rt
      FROM l),
chosen AS (SELECT file FROM p WHERE NOT blank GROUP BY file
           ORDER BY CASE file WHEN 'proxy/access.log' THEN 1 ELSE 2 END LIMIT 1),
tail AS (SELECT p.* FROM p JOIN chosen USING (file) ORDER BY line_no DESC, line_id DESC LIMIT 1000),
k AS (SELECT * FROM tail WHERE NOT blank)
SELECT (SELECT file FROM chosen) AS file, COUNT(*) AS requests,
       COALESCE(round(100.0 * COUNT(*) FILTER (WHERE status >= 200 AND status < 400) / NULLIF(COUNT(*), 0), 2), 0.0) AS response_success,
       COALESCE(round(AVG(rt) FILTER (WHERE rt > 0 AND rt < 60), 4), 0.0) AS response_time,
       COALESCE(MIN(rt) FILTER (WHERE rt > 0 AND rt < 60), 0.0) AS min_response_time,
       COALESCE(MAX(rt) FILTER (WHERE rt > 0 AND rt < 60), 0.0) AS max_response_time
FROM k
