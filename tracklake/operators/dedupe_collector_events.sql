-- One row per delivery id.
SELECT DISTINCT ON (event_id) * FROM collector_events ORDER BY event_id
