-- The first log row of each id.
-- uses: timed_log
SELECT sync_id, coalesce(trigger_type, 0) AS trigger_type, coalesce(trigger_ref, 0) AS trigger_ref,
       coalesce(machine_id, 0) AS machine_id, cdt, udt, created_ms, elapsed, elapsed_text,
       count(*) OVER (PARTITION BY sync_id) AS log_rows
FROM timed_log log
WHERE sync_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sync_id
    ORDER BY cdt NULLS LAST, udt NULLS LAST, log.machine_id NULLS LAST, log.trigger_type NULLS LAST,
             log.trigger_ref NULLS LAST
) = 1
