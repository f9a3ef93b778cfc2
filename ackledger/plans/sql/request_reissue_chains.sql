-- uses: request_facts
WITH linked AS (
    SELECT *,
           created_ms - lag(created_ms) OVER in_order <= 900000
               AND coalesce(lag(first_ack_ms) OVER in_order > created_ms, true) AS continues
    FROM request_facts
    WHERE created_ms IS NOT NULL
    WINDOW in_order AS (PARTITION BY machine_id, trigger_type, trigger_ref ORDER BY created_ms, sync_id)
), chained AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER in_order AS chain
    FROM linked
    WINDOW in_order AS (PARTITION BY machine_id, trigger_type, trigger_ref ORDER BY created_ms, sync_id)
)
SELECT first(sync_id ORDER BY created_ms, sync_id) AS first_sync_id,
       last(sync_id ORDER BY created_ms, sync_id) AS last_sync_id,
       machine_id, trigger_type, trigger_ref, count(*) AS attempts, min(created_ts) AS started_ts,
       min(first_ack_ts) AS answered_ts
FROM chained
GROUP BY machine_id, trigger_type, trigger_ref, chain
HAVING count(*) > 1
