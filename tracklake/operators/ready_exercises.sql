-- Created exercises with a document and a simulation; the last in manifest order is selected.
WITH ready AS (
  SELECT m.id AS exercise_id, m.position, m.entry_id
  FROM manifest_entries m JOIN exercise_meta e ON e.exercise_id = m.id
  WHERE m.manifest = 'exercises' AND m.state = 'created' AND len(e.documents) > 0 AND len(e.simulations) > 0)
SELECT exercise_id, position,
       ROW_NUMBER() OVER (ORDER BY position DESC, entry_id DESC) = 1 AS selected
FROM ready
