-- uses: request_facts
WITH ordered AS (
    SELECT *, count(latency_ms) OVER in_order AS run, lead(created_ts) OVER in_order AS next_ts
    FROM request_facts JOIN machines USING (machine_id)
    WHERE created_ms IS NOT NULL AND structure_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY structure_id ORDER BY created_ms, sync_id)
)
SELECT structure_id, first(sync_id ORDER BY created_ms, sync_id) AS first_sync_id, min(created_ts) AS started_ts,
       max(created_ts) AS ended_ts, count(*) AS requests, count(DISTINCT machine_id) AS machines_hit,
       last(next_ts ORDER BY created_ms, sync_id) AS recovered_ts
FROM ordered
WHERE acks = 0
GROUP BY structure_id, run
HAVING count(*) >= 5
