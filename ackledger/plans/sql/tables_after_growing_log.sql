-- The log and the machines when an event only sees the log rows created by its time.
-- uses: ack_events, requests, timed_log
WITH applied AS (
    SELECT * FROM ack_events JOIN requests ON req_id = sync_id WHERE elapsed IS NOT NULL AND created_ms <= event_ms
), last_events AS (
    SELECT req_id, elapsed_text AS new_duration, max(event_ms) AS event_ms FROM applied GROUP BY ALL
), last_locks AS (
    SELECT machine_id, last(trigger_ref ORDER BY event_ms, kind = 'ack', partition_id, msg_offset) AS lock_value
    FROM applied
    WHERE trigger_type = 4
    GROUP BY machine_id
)
SELECT 'sync_log' AS target, sync_id, machine_id, CASE WHEN req_id IS NULL THEN status ELSE 1 END AS status,
       coalesce(new_duration, duration) AS duration, NULL AS is_lock
FROM timed_log LEFT JOIN last_events ON sync_id = req_id AND coalesce(created_ms <= event_ms, true)
UNION ALL
SELECT 'machines', NULL, machine_id, NULL, NULL, coalesce(lock_value, is_lock)
FROM machines LEFT JOIN last_locks USING (machine_id)
