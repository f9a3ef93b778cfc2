-- uses: request_facts, ack_events
SELECT sync_id, created_ts, -latency_ms AS early_ms, event_ts AS rescued_ts, kind AS rescued_by
FROM request_facts LEFT JOIN ack_events ON req_id = sync_id AND event_ms >= created_ms
WHERE latency_ms < 0
QUALIFY row_number() OVER (PARTITION BY sync_id ORDER BY event_ms, kind = 'ack') = 1
