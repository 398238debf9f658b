-- First broken catalog rule of each create or update request.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM exercise_requests ORDER BY request_id)
SELECT request_id, action,
       CASE
         WHEN origin IS NOT NULL AND origin <> '' AND origin NOT IN ('CA-SUL', 'CA-LESTE') THEN 'invalid_origin'
         WHEN simulation_type IS NOT NULL AND simulation_type <> ''
              AND simulation_type NOT IN ('viva', 'virtual', 'construtiva') THEN 'invalid_simulation_type'
         WHEN action = 'create' AND COALESCE(substring(description, 1, 6), '') <> ''
              AND NOT regexp_full_match(substring(description, 1, 6), '[A-Za-z0-9]+') THEN 'invalid_short_description'
       END AS error
FROM r
WHERE action IN ('create', 'update')
