-- Catalog listing with status, name and stored document / simulation-folder counts.
WITH ids AS (SELECT id, bool_or(state = 'processed') AS processed FROM manifest_entries WHERE manifest = 'exercises' GROUP BY id),
docs AS (SELECT ids.id, COUNT(*) AS n FROM ids JOIN document_files f ON starts_with(f.path, 'exercises/' || ids.id || '/documents/') GROUP BY ids.id),
sims AS (SELECT ids.id,
                COUNT(DISTINCT split_part(substring(c.path, length('exercises/' || ids.id || '/simulations/') + 1), '/', 1)) AS n
         FROM ids JOIN capture_files c ON starts_with(c.path, 'exercises/' || ids.id || '/simulations/') GROUP BY ids.id)
SELECT ids.id AS exercise_id,
       CASE WHEN ids.processed THEN 'processado' WHEN e.exercise_id IS NOT NULL THEN 'criado' ELSE 'erro' END AS status,
       e.name,
       CASE WHEN e.exercise_id IS NULL THEN 0 ELSE COALESCE(docs.n, 0) END AS document_count,
       CASE WHEN e.exercise_id IS NULL THEN 0 ELSE COALESCE(sims.n, 0) END AS simulation_count
FROM ids LEFT JOIN exercise_meta e ON e.exercise_id = ids.id
LEFT JOIN docs ON docs.id = ids.id LEFT JOIN sims ON sims.id = ids.id
