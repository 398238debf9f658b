-- Exercise manifest entries with their rank within state and metadata sizes.
SELECT m.id AS exercise_id,
       m.state,
       CAST(ROW_NUMBER() OVER (PARTITION BY m.state ORDER BY m.position, m.entry_id) AS INTEGER) AS rank,
       e.exercise_id IS NOT NULL AS has_metadata,
       CAST(COALESCE(len(e.documents), 0) AS INTEGER) AS documents,
       CAST(COALESCE(len(e.simulations), 0) AS INTEGER) AS simulations
FROM manifest_entries m
LEFT JOIN exercise_meta e ON e.exercise_id = m.id
WHERE m.manifest = 'exercises'
