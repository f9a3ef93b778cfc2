-- uses: accepted_acks
SELECT req_id, accepted_ts, partition_id, msg_offset, source_id
FROM accepted_acks ANTI JOIN sync_log ON req_id = sync_id
