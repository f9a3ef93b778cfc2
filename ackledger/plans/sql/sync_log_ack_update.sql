-- uses: updated_log
SELECT sync_id, machine_id, cdt, log.status AS old_status, log.duration AS old_duration,
       new_status AS status, new_duration AS duration
FROM updated_log log
WHERE log.status IS DISTINCT FROM new_status OR log.duration IS DISTINCT FROM new_duration
