-- uses: request_facts
SELECT sync_id, machine_id, trigger_type, created_ts,
       ((SELECT epoch_us(max(arrival_ts)) // 1000 FROM raw_acks) - created_ms) // 1000 AS age_seconds,
       EXISTS (
           SELECT 1 FROM request_facts later
           WHERE later.machine_id = waiting.machine_id AND later.trigger_type = waiting.trigger_type
             AND later.acks > 0 AND later.created_ms > waiting.created_ms
       ) AS superseded
FROM request_facts waiting ANTI JOIN (SELECT sync_id FROM sync_log WHERE status = 1) USING (sync_id)
WHERE acks = 0 AND created_ms + 120000 <= (SELECT epoch_us(max(arrival_ts)) // 1000 FROM raw_acks)
