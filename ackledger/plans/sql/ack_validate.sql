-- uses: decoded_records
SELECT partition_id, msg_offset, req_id, reject_reason FROM decoded_records
