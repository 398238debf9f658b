-- Capture files of every simulation with the DIS/PROTO decision per simulation.
WITH sims AS (SELECT exercise_id, UNNEST(simulations).path AS simulation_path,
                     UNNEST(generate_series(0, len(simulations) - 1)) AS sim_index
              FROM exercise_meta),
s AS (SELECT * FROM sims WHERE simulation_path IS NOT NULL AND simulation_path <> ''),
c AS (SELECT path, length, CASE WHEN suffix(lower(path), '.bin') THEN 'DIS' WHEN suffix(lower(path), '.pb') THEN 'PROTO' END AS capture_type
      FROM capture_files WHERE length <= 104857600),
m AS (SELECT s.exercise_id, s.sim_index, c.* FROM s JOIN c ON starts_with(c.path, s.simulation_path || '/') WHERE c.capture_type IS NOT NULL),
k AS (SELECT *, bool_or(capture_type = 'DIS') OVER (PARTITION BY exercise_id, sim_index) AS has_dis FROM m)
SELECT s.exercise_id, s.simulation_path, k.path, k.capture_type, k.length,
       TRY_CAST(NULLIF(regexp_extract(regexp_extract(k.path, '[^/]*$'), '^(?i)session-(pdus|proto)_([0-9]+)\.(bin|pb)$', 2), '') AS INTEGER) AS segment_no
FROM s LEFT JOIN (SELECT * FROM k WHERE NOT has_dis OR capture_type = 'DIS') k
  ON k.exercise_id = s.exercise_id AND k.sim_index = s.sim_index
