-- Seconds from a client's pending disconnect to its next connect.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM collector_events WHERE kind IN ('connect', 'close') ORDER BY event_id),
     w AS (SELECT *,
                  LAST(CASE WHEN kind = 'close' THEN seq END IGNORE NULLS) OVER prior AS close_seq,
                  LAST(CASE WHEN kind = 'close' THEN arrived_at END IGNORE NULLS) OVER prior AS close_at,
                  LAST(CASE WHEN kind = 'connect' THEN seq END IGNORE NULLS) OVER prior AS connect_seq
           FROM e
           WINDOW prior AS (PARTITION BY collector, client_ip ORDER BY seq, event_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT collector, client_ip, event_id AS connect_event_id,
       (epoch_us(arrived_at) // 1000 - epoch_us(close_at) // 1000) / 1000.0 AS seconds
FROM w
WHERE kind = 'connect' AND close_seq IS NOT NULL AND (connect_seq IS NULL OR connect_seq < close_seq)
