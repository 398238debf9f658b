-- Lookup requests answered from the metadata table.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM exercise_requests ORDER BY request_id)
SELECT r.request_id, r.exercise_id, e.exercise_id IS NOT NULL AS found, e.name, e.origin, e.simulation_type
FROM r LEFT JOIN exercise_meta e ON e.exercise_id = r.exercise_id
WHERE r.action = 'lookup'
