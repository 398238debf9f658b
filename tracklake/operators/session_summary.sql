-- Metadata record of every closed collector session.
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
               COUNT(DISTINCT client_ip) FILTER (WHERE kind = 'connect') AS clients,
               list(client_ip ORDER BY seq, event_id) FILTER (WHERE kind = 'connect') AS sources
        FROM counted GROUP BY collector, sess),
sess AS (SELECT collector, sess, session_start, first_seq,
                 CASE WHEN final_count = 0 THEN end_at END AS session_end,
                 CASE WHEN final_count = 0 THEN end_seq END AS last_seq,
                 connections, sources
          FROM agg),
top AS (SELECT collector, MAX(seq) AS top FROM e GROUP BY collector),
msgs AS (SELECT s.collector, s.sess, s.session_start, m.seq, m.arrived_at, COALESCE(octet_length(m.payload), 0) AS size,
                epoch_us(m.arrived_at) // 30000000 * 30000000 AS w
         FROM sess s JOIN top USING (collector) JOIN e m
           ON m.collector = s.collector AND m.kind = 'message'
          AND m.seq >= s.first_seq AND m.seq <= COALESCE(s.last_seq, greatest(top.top, s.first_seq))),
per AS (SELECT collector, sess, COUNT(*) AS messages, SUM(size) AS bytes, COUNT(DISTINCT w) AS segments
        FROM msgs GROUP BY collector, sess)
SELECT s.collector, s.session_start, s.session_end,
       round((epoch_us(s.session_end) - epoch_us(s.session_start)) / 60000000.0, 2) AS duration_minutes,
       COALESCE(p.messages, 0) AS messages, COALESCE(p.bytes, 0) AS bytes, s.connections, s.sources,
       replace(replace(s.sources[1], '::ffff:', ''), ':', '_') || '_' || strftime(s.session_start AT TIME ZONE 'UTC', '%Y-%m-%d') AS parent_folder,
       strftime(s.session_start AT TIME ZONE 'UTC', '%H-%M.%S') AS child_folder,
       CASE WHEN COALESCE(p.segments, 0) = 0 THEN []::VARCHAR[]
            ELSE list_transform(range(1, p.segments + 1),
                                lambda n: CASE WHEN contains(s.collector, 'dis') THEN 'session-pdus_' || n || '.bin'
                                          ELSE 'session-proto_' || n || '.pb' END) END AS segment_names
FROM sess s LEFT JOIN per p USING (collector, sess)
WHERE s.session_end IS NOT NULL
