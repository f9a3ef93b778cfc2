-- uses: timed_log, valid_acks
SELECT sync_id, make_timestamptz(created_ms * 1000) AS created_ts, make_timestamptz(min(arrival_ms) * 1000) AS ack_ts,
       count(req_id) = 0 AS timed_out
FROM timed_log LEFT JOIN valid_acks ON req_id = sync_id AND arrival_ms - created_ms BETWEEN -120000 AND 119999
WHERE sync_id IS NOT NULL AND created_ms IS NOT NULL
GROUP BY sync_id, created_ms
