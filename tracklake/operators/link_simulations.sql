-- Outcome of every staged path named by link requests (one mover per staging folder).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM exercise_requests ORDER BY request_id),
el AS (SELECT request_id, received_at, exercise_id, UNNEST(paths) AS path, UNNEST(generate_series(0, len(paths) - 1)) AS path_index
       FROM r WHERE action = 'link_simulations'),
e AS (SELECT el.*, CASE WHEN starts_with(path, 'staging') THEN path ELSE 'staging/' || path END AS full_path,
             m.exercise_id IS NOT NULL AS known,
             COALESCE(list_contains(list_transform(m.simulations, lambda x: x.original_path), el.path)
                      OR list_contains(list_transform(m.simulations, lambda x: x.original_path), 'staging/' || el.path), false) AS pre
      FROM el LEFT JOIN exercise_meta m ON m.exercise_id = el.exercise_id),
f AS (SELECT e.*, (SELECT COUNT(*) FROM capture_files c WHERE starts_with(c.path, e.full_path || '/')) AS files FROM e),
o AS (SELECT f.*, known AND NOT pre AND files > 0 AS eligible FROM f),
m AS (SELECT o.*,
             arg_min(exercise_id, (received_at, request_id, path_index)) FILTER (WHERE eligible) OVER (PARTITION BY full_path) AS mover_ex,
             min((received_at, request_id, path_index)) FILTER (WHERE eligible) OVER (PARTITION BY full_path) AS mover_key
      FROM o),
res AS (SELECT *, CASE WHEN NOT known THEN 'rejected'
                       WHEN pre THEN 'already_linked'
                       WHEN eligible AND (received_at, request_id, path_index) = mover_key THEN 'moved'
                       WHEN mover_key IS NOT NULL AND (received_at, request_id, path_index) > mover_key AND mover_ex = exercise_id THEN 'already_linked'
                       ELSE 'empty' END AS outcome
        FROM m)
SELECT request_id, CAST(path_index AS INTEGER) AS path_index, exercise_id, path, outcome,
       CASE WHEN outcome = 'moved' THEN 'exercises/' || exercise_id || '/simulations/' || regexp_extract(path, '[^/]*$') END AS new_path,
       CASE WHEN outcome = 'moved' THEN files END AS files_moved
FROM res
