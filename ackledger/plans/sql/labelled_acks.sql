-- Every valid ack with the start of its two-minute window, and whether it opened it.
-- uses: valid_acks, window_starts
SELECT acks.*,
       accepted_ms,
       make_timestamptz(accepted_ms * 1000) AS accepted_ts,
       row_number() OVER (PARTITION BY acks.req_id, accepted_ms ORDER BY arrival_ms, partition_id, msg_offset) = 1
           AS is_accepted
FROM valid_acks acks ASOF JOIN (SELECT * FROM window_starts WHERE ttl_ms = 120000) windows
  ON acks.req_id = windows.req_id AND arrival_ms >= accepted_ms
