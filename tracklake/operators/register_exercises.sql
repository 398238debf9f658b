-- Created list after registering valid create requests (a re-registered id moves to the end).
WITH r AS (SELECT DISTINCT ON (request_id) * FROM exercise_requests ORDER BY request_id),
c AS (SELECT *, COALESCE(origin, 'undefined') || '-' || COALESCE(simulation_type, 'undefined') || '-'
                || substring(COALESCE(description, ''), 1, 6) || '-' || strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS new_id
      FROM r
      WHERE action = 'create'
        AND NOT (COALESCE(origin, '') <> '' AND origin NOT IN ('CA-SUL', 'CA-LESTE'))
        AND NOT (COALESCE(simulation_type, '') <> '' AND simulation_type NOT IN ('viva', 'virtual', 'construtiva'))
        AND NOT (COALESCE(substring(description, 1, 6), '') <> '' AND NOT regexp_full_match(substring(description, 1, 6), '[A-Za-z0-9]+'))),
newest AS (SELECT DISTINCT ON (new_id) * FROM c ORDER BY new_id, received_at DESC, request_id DESC),
lst AS (SELECT id AS exercise_id, 0 AS g, NULL::TIMESTAMPTZ AS k1, position AS k2, created_at, NULL::BIGINT AS request_id
        FROM manifest_entries WHERE manifest = 'exercises' AND state = 'created' AND id NOT IN (SELECT new_id FROM newest)
        UNION ALL
        SELECT new_id, 1, received_at, request_id, received_at, request_id FROM newest)
SELECT exercise_id, CAST(ROW_NUMBER() OVER (ORDER BY g, k1, k2) AS INTEGER) AS rank, created_at, request_id FROM lst
