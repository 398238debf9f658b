-- Final fields of exercises with accepted updates (last non-empty value per field wins).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM exercise_requests ORDER BY request_id),
u AS (SELECT r.* FROM r JOIN exercise_meta e ON e.exercise_id = r.exercise_id
      WHERE r.action = 'update'
        AND NOT (COALESCE(r.origin, '') <> '' AND r.origin NOT IN ('CA-SUL', 'CA-LESTE'))
        AND NOT (COALESCE(r.simulation_type, '') <> '' AND r.simulation_type NOT IN ('viva', 'virtual', 'construtiva'))),
agg AS (SELECT exercise_id,
               arg_max(name, (received_at, request_id)) FILTER (WHERE COALESCE(name, '') <> '') AS name,
               arg_max(description, (received_at, request_id)) FILTER (WHERE COALESCE(description, '') <> '') AS description,
               arg_max(simulation_type, (received_at, request_id)) FILTER (WHERE COALESCE(simulation_type, '') <> '') AS simulation_type,
               arg_max(origin, (received_at, request_id)) FILTER (WHERE COALESCE(origin, '') <> '') AS origin,
               arg_max(start_date, (received_at, request_id)) FILTER (WHERE COALESCE(start_date, '') <> '') AS start_date,
               arg_max(end_date, (received_at, request_id)) FILTER (WHERE COALESCE(end_date, '') <> '') AS end_date,
               arg_max(trained_force, (received_at, request_id)) FILTER (WHERE COALESCE(trained_force, '') <> '') AS trained_force,
               arg_max(wiki_url, (received_at, request_id)) FILTER (WHERE COALESCE(wiki_url, '') <> '') AS wiki_url,
               MAX(received_at) AS updated_at, COUNT(*) AS updates
        FROM u GROUP BY exercise_id)
SELECT a.exercise_id,
       COALESCE(a.name, e.name) AS name, COALESCE(a.description, e.description) AS description,
       COALESCE(a.simulation_type, e.simulation_type) AS simulation_type, COALESCE(a.origin, e.origin) AS origin,
       COALESCE(a.start_date, e.start_date) AS start_date, COALESCE(a.end_date, e.end_date) AS end_date,
       COALESCE(a.trained_force, e.trained_force) AS trained_force, COALESCE(a.wiki_url, e.wiki_url) AS wiki_url,
       a.updated_at, a.updates
FROM agg a JOIN exercise_meta e ON e.exercise_id = a.exercise_id
