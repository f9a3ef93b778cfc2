-- uses: labelled_acks
SELECT req_id, partition_id, msg_offset, make_timestamptz(arrival_ms * 1000) AS seen_ts, accepted_ts,
       arrival_ms - accepted_ms AS delay_ms
FROM labelled_acks
WHERE NOT is_accepted
