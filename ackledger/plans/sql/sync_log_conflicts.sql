-- uses: timed_log
SELECT sync_id, count(*) AS log_rows, count(DISTINCT (trigger_type, trigger_ref, machine_id, cdt, udt)) AS variants,
       count(DISTINCT coalesce(elapsed_text, 'none')) > 1 AS duration_differs,
       count(DISTINCT CASE
           WHEN trigger_type = 4 AND elapsed IS NOT NULL THEN coalesce(machine_id, 0) || ' ' || coalesce(trigger_ref, 0)
           ELSE 'none'
       END) > 1 AS lock_differs
FROM timed_log
WHERE sync_id IS NOT NULL
GROUP BY sync_id
HAVING count(*) > 1
