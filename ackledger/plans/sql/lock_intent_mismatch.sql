-- uses: machine_lock_update, requests, valid_acks
WITH newest AS (
    SELECT * FROM requests
    WHERE trigger_type = 4 AND cdt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY cdt DESC, sync_id DESC) = 1
)
SELECT machine_id, is_lock, sync_id, trigger_ref AS wanted_lock,
       CASE
           WHEN sync_id NOT IN (SELECT req_id FROM valid_acks) THEN 'unanswered'
           WHEN udt IS NULL THEN 'null_timestamp'
           ELSE 'overwritten'
       END AS cause
FROM machine_lock_update JOIN newest USING (machine_id)
WHERE is_lock IS DISTINCT FROM trigger_ref
