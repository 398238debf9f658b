-- Event time of DIS messages from the header timestamp and the arrival hour, and the delay.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM collector_events ORDER BY event_id),
m AS (SELECT event_id, arrived_at,
             ('0x' || substring(hex(payload), 9, 8))::UBIGINT::BIGINT AS dis_timestamp
      FROM e WHERE kind = 'message' AND contains(collector, 'dis') AND octet_length(payload) >= 12),
t AS (SELECT *, epoch_us(date_trunc('hour', arrived_at)) + (dis_timestamp * 3600000 // 2147483647) * 1000 AS event_us FROM m)
SELECT event_id, dis_timestamp, make_timestamptz(event_us) AS event_time,
       CAST(floor((epoch_us(arrived_at) - event_us) / 1000.0) AS BIGINT) AS delay_ms
FROM t
