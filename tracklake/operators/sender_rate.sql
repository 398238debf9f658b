-- Cumulative packets per second since the sender process started.
SELECT msg_id, run_id, packet_count,
       CASE WHEN epoch_us(sent_at) - epoch_us(run_started_at) > 0
            THEN round(packet_count / ((epoch_us(sent_at) - epoch_us(run_started_at)) / 1000000.0), 2) END AS msg_rate,
       encoding_ms, size_bytes
FROM sent_messages
