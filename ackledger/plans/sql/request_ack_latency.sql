-- uses: request_facts
SELECT sync_id, machine_id, trigger_type, created_ts, acks, first_ack_ts, latency_ms FROM request_facts
