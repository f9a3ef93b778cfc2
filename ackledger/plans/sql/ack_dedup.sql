-- uses: accepted_acks
SELECT req_id, accepted_ts, partition_id, msg_offset FROM accepted_acks
