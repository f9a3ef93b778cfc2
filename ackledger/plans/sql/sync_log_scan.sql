SELECT sync_id, coalesce(trigger_type, 0) AS trigger_type, coalesce(trigger_ref, 0) AS trigger_ref,
       coalesce(machine_id, 0) AS machine_id, cdt, udt
FROM sync_log
