-- Running disconnects per session (closes) and upload time and success rate (uploads).
WITH RECURSIVE e AS (SELECT DISTINCT ON (event_id) * FROM collector_events ORDER BY event_id),
cc AS (SELECT collector, event_id, kind, arrived_at, seq, client_ip,
              ROW_NUMBER() OVER (PARTITION BY collector ORDER BY seq, event_id) AS rn
       FROM e WHERE kind IN ('connect', 'close')),
walk(collector, rn, before, cnt, sess, zero_t, opens, zero) AS (
  SELECT DISTINCT collector, 0::BIGINT, 0, 0, 0, NULL::TIMESTAMPTZ, false, false FROM cc
  UNION ALL
  SELECT w.collector, c.rn, w.cnt,
         CASE WHEN c.kind = 'connect' THEN w.cnt + 1 WHEN w.cnt = 0 THEN 0 ELSE w.cnt - 1 END,
         w.sess + CASE WHEN c.kind = 'connect' AND w.cnt = 0
                            AND (w.zero_t IS NULL OR epoch_us(c.arrived_at) > epoch_us(w.zero_t) + 10000000) THEN 1 ELSE 0 END,
         CASE WHEN c.kind = 'close' AND w.cnt = 1 THEN c.arrived_at ELSE w.zero_t END,
         c.kind = 'connect' AND w.cnt = 0 AND (w.zero_t IS NULL OR epoch_us(c.arrived_at) > epoch_us(w.zero_t) + 10000000),
         c.kind = 'close' AND w.cnt = 1
  FROM walk w JOIN cc c ON c.collector = w.collector AND c.rn = w.rn + 1),
steps AS (SELECT cc.*, w.before, w.cnt, w.sess, w.opens, w.zero FROM walk w JOIN cc USING (collector, rn)),
counted AS (SELECT * FROM steps WHERE sess > 0 AND NOT (kind = 'close' AND before = 0)),
agg AS (SELECT collector, sess,
               arg_min(arrived_at, seq) FILTER (WHERE opens) AS session_start,
               MIN(seq) FILTER (WHERE opens) AS first_seq,
               arg_max(cnt, seq) AS final_count,
               arg_max(arrived_at, seq) FILTER (WHERE zero) AS end_at,
               MAX(seq) FILTER (WHERE zero) AS end_seq,
               COUNT(*) FILTER (WHERE kind = 'connect') AS connections,
               COUNT(DISTINCT client_ip) FILTER (WHERE kind = 'connect') AS clients
        FROM counted GROUP BY collector, sess),
spans AS (SELECT collector, sess, first_seq, CASE WHEN final_count = 0 THEN end_seq END AS last_seq FROM agg),
closes AS (SELECT s.event_id, s.collector, s.seq, s.sess,
                  COALESCE(s.seq >= p.first_seq AND s.seq <= COALESCE(p.last_seq, 9223372036854775807), false) AS inside
           FROM steps s LEFT JOIN spans p ON p.collector = s.collector AND p.sess = s.sess
           WHERE s.kind = 'close'),
ups AS (SELECT event_id, collector, seq, upload_ms, COALESCE(upload_ok, false) AS ok FROM e WHERE kind = 'upload')
SELECT event_id, collector, 'close' AS kind,
       ROW_NUMBER() OVER (PARTITION BY collector, sess, inside ORDER BY seq, event_id) AS disconnect_count,
       NULL::DOUBLE AS upload_seconds, NULL::DOUBLE AS success_rate
FROM closes
UNION ALL
SELECT event_id, collector, 'upload', NULL, upload_ms / 1000.0,
       round(100.0 * SUM(CASE WHEN ok THEN 1 ELSE 0 END) OVER w / COUNT(*) OVER w, 2)
FROM ups
WINDOW w AS (PARTITION BY collector ORDER BY seq, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
