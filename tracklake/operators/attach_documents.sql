-- Accepted document uploads with their position in the exercise's document list.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM exercise_requests ORDER BY request_id),
     a AS (SELECT r.request_id, r.received_at, r.exercise_id, r.document.name AS doc_name, len(e.documents) AS existing
           FROM r JOIN exercise_meta e ON e.exercise_id = r.exercise_id
           WHERE r.action = 'attach_document' AND r.document.name IS NOT NULL AND r.document.name <> '')
SELECT request_id, exercise_id,
       CAST(existing + ROW_NUMBER() OVER (PARTITION BY exercise_id ORDER BY received_at, request_id) - 1 AS INTEGER) AS doc_index,
       'exercises/' || exercise_id || '/documents/' || doc_name AS path
FROM a
