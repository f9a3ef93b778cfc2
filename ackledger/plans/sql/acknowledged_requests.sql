-- uses: updated_log
SELECT sync_id, machine_id, new_status AS status, new_duration AS duration FROM updated_log WHERE new_status = 1
