-- CPU and memory per component from its first parsable stats line (as of 2026-11-15 12:00 UTC).
WITH l AS (SELECT line_no, line_id, line FROM service_logs
           WHERE source = 'container_stats'
             AND captured_at > TIMESTAMPTZ '2026-11-15 11:40:00+00' AND captured_at <= TIMESTAMPTZ '2026-11-15 12:00:00+00'
             AND starts_with(trim(line), '{') AND json_valid(line)),
p AS (SELECT line_no, line_id,
             lower(COALESCE(json_extract_string(line, '$.Container'), '')) AS c,
             lower(COALESCE(json_extract_string(line, '$.Name'), '')) AS n,
             TRY_CAST(replace(json_extract_string(line, '$.CPUPerc'), '%', '') AS DOUBLE) AS cpu,
             trim(split_part(COALESCE(json_extract_string(line, '$.MemUsage'), '0B / 0B'), ' / ', 1)) AS mt
      FROM l),
q AS (SELECT *, TRY_CAST(regexp_replace(mt, '[^0-9.]', '', 'g') AS DOUBLE) AS mn FROM p WHERE cpu IS NOT NULL),
v AS (SELECT *, CASE WHEN contains(mt, 'GiB') OR contains(mt, 'GB') THEN mn
                     WHEN contains(mt, 'MiB') OR contains(mt, 'MB') THEN mn / 1024.0
                     WHEN contains(mt, 'KiB') OR contains(mt, 'KB') THEN mn / 1048576.0 ELSE 0.0 END AS mem FROM q),
comps AS (SELECT * FROM (VALUES ('nginx', 1), ('airflow', 2), ('minio', 3), ('spark', 4), ('dremio', 5)) t(component, k))
SELECT comps.component,
       COALESCE(round(arg_min(v.cpu, (v.line_no, v.line_id)), 2), 0.0) AS cpu_usage,
       COALESCE(round(COALESCE(arg_min(v.mem, (v.line_no, v.line_id)), 0.0), 3), 0.0) AS memory_usage
FROM comps LEFT JOIN v ON contains(v.c, comps.component) OR contains(v.n, comps.component)
GROUP BY comps.component, comps.k ORDER BY comps.k
