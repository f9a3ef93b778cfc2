-- uses: ack_events, requests
SELECT machine_id,
       row_number() OVER (PARTITION BY machine_id ORDER BY event_ms, kind = 'ack', partition_id, msg_offset)
           AS write_no,
       event_ts, kind, req_id, trigger_ref AS lock_value,
       machine_id IN (SELECT machine_id FROM machines) AS machine_known
FROM ack_events JOIN requests ON req_id = sync_id
WHERE trigger_type = 4 AND elapsed IS NOT NULL
