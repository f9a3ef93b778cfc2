-- uses: lock_history, requests
SELECT sync_id, machine_id, trigger_type, make_timestamptz(created_ms * 1000) AS created_ts, is_lock,
       valid_from AS locked_since, req_id AS lock_req_id
FROM requests JOIN lock_history USING (machine_id)
WHERE cdt IS NOT NULL AND trigger_type <> 4 AND is_lock <> 0
  AND coalesce(valid_from <= created_ts, true) AND coalesce(created_ts < valid_to, true)
