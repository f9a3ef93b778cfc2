-- uses: accepted_acks, requests
SELECT req_id, accepted_ts, machine_id, trigger_ref AS lock_value
FROM accepted_acks JOIN requests ON req_id = sync_id
WHERE trigger_type = 4 AND elapsed IS NOT NULL
