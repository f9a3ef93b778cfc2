-- uses: lock_writes
SELECT machine_id, machines.is_lock AS old_lock, coalesce(lock_value, machines.is_lock) AS is_lock, req_id,
       event_ts AS accepted_ts
FROM machines LEFT JOIN (
    SELECT * FROM lock_writes WHERE kind = 'ack' QUALIFY write_no = max(write_no) OVER (PARTITION BY machine_id)
) USING (machine_id)
