-- uses: requests
WITH judged AS (
    SELECT log.*, list_distinct([
        CASE WHEN log.sync_id IS NULL THEN 'no_id' END,
        CASE WHEN cdt IS NULL OR udt IS NULL THEN 'no_time' END,
        CASE WHEN udt < cdt THEN 'reversed_time' END,
        CASE WHEN trigger_type IS NULL THEN 'no_type' END,
        CASE WHEN trigger_type = 4 AND trigger_ref IS NULL THEN 'no_lock_value' END,
        CASE WHEN machine_id IS NULL THEN 'no_machine'
             WHEN machine_id NOT IN (SELECT machine_id FROM machines) THEN 'unknown_machine' END,
        CASE WHEN status = 1 AND elapsed IS NOT NULL AND duration IS DISTINCT FROM elapsed_text THEN 'wrong_duration' END
    ]) AS faults
    FROM sync_log log LEFT JOIN (SELECT sync_id, elapsed, elapsed_text FROM requests) USING (sync_id)
)
SELECT sync_id, machine_id, cdt, udt, unnest(CASE WHEN len(faults) = 0 THEN [NULL] ELSE faults END) AS fault
FROM judged
