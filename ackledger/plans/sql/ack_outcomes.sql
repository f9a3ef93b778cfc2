-- uses: ack_events, requests
SELECT req_id, kind, event_ts, partition_id, msg_offset,
       CASE
           WHEN sync_id IS NULL THEN 'no_log_row'
           WHEN elapsed IS NULL THEN 'null_timestamp'
           WHEN trigger_type = 4 THEN 'acked_lock'
           ELSE 'acked'
       END AS outcome,
       elapsed_text AS duration
FROM ack_events LEFT JOIN requests ON req_id = sync_id
