-- uses: lock_writes
WITH flags AS (
    SELECT machine_id, 0 AS write_no, is_lock, NULL AS valid_from, NULL AS req_id FROM machines
    UNION ALL
    SELECT machine_id, write_no, lock_value, event_ts, req_id FROM lock_writes WHERE machine_known
), changes AS (
    SELECT * FROM flags
    QUALIFY write_no = 0 OR is_lock IS DISTINCT FROM lag(is_lock) OVER (PARTITION BY machine_id ORDER BY write_no)
)
SELECT machine_id, row_number() OVER in_order - 1 AS period_no, is_lock, valid_from,
       lead(valid_from) OVER in_order AS valid_to, req_id
FROM changes
WINDOW in_order AS (PARTITION BY machine_id ORDER BY write_no)
