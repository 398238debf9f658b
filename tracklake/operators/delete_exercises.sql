-- Exercise manifest entries left after the delete requests (exact ids, both states).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM exercise_requests ORDER BY request_id)
SELECT m.entry_id, m.id AS exercise_id, m.state, m.position
FROM manifest_entries m
WHERE m.manifest = 'exercises'
  AND m.id NOT IN (SELECT exercise_id FROM r WHERE action = 'delete' AND exercise_id IS NOT NULL)
