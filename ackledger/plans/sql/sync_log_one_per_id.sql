-- uses: requests
SELECT sync_id, trigger_type, trigger_ref, machine_id, cdt, udt, log_rows FROM requests
