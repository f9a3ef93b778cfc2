-- uses: valid_acks
SELECT partition_id, msg_offset, arrival_ts, coalesce(device_key, body_key) AS ack_key, req_id FROM valid_acks
