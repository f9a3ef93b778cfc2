-- uses: accepted_acks, requests
SELECT req_id, accepted_ts, source_id, trigger_type, trigger_ref, machine_id, cdt, udt
FROM accepted_acks JOIN requests ON req_id = sync_id
