-- uses: valid_acks
SELECT source_id, structure_id, license_id, expiry_date, req_id AS last_req_id, arrival_ts AS last_seen_ts,
       min(arrival_ts) OVER (PARTITION BY source_id) AS first_seen_ts
FROM valid_acks
WHERE source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY arrival_ts DESC, partition_id DESC, msg_offset DESC) = 1
