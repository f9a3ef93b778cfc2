-- The log and the machines after all acks.
-- uses: updated_log, machine_lock_update
SELECT 'sync_log' AS target, sync_id, machine_id, new_status AS status, new_duration AS duration, NULL AS is_lock
FROM updated_log
UNION ALL
SELECT 'machines', NULL, machine_id, NULL, NULL, is_lock FROM machine_lock_update
