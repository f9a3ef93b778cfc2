-- Each request with its acks.
-- uses: requests, valid_acks
SELECT requests.*, coalesce(acks, 0) AS acks, first_ack_ms, first_ack_ms - created_ms AS latency_ms,
       make_timestamptz(created_ms * 1000) AS created_ts, make_timestamptz(first_ack_ms * 1000) AS first_ack_ts
FROM requests
LEFT JOIN (SELECT req_id, count(*) AS acks, min(arrival_ms) AS first_ack_ms FROM valid_acks GROUP BY req_id)
  ON req_id = sync_id
