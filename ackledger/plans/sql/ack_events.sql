-- Each accepted ack and its expiry.
-- uses: accepted_acks
SELECT req_id, partition_id, msg_offset, accepted_ts, kind, event_ms, make_timestamptz(event_ms * 1000) AS event_ts
FROM (
    SELECT *, 'ack' AS kind, accepted_ms AS event_ms FROM accepted_acks
    UNION ALL
    SELECT *, 'expired', accepted_ms + 120000 FROM accepted_acks
)
