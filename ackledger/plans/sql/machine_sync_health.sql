-- uses: request_facts
WITH dated AS (
    SELECT *, count(latency_ms) OVER (PARTITION BY machine_id ORDER BY created_ms, sync_id) AS run
    FROM request_facts
    WHERE created_ms IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (acks = 0) OVER (PARTITION BY machine_id, run) AS misses FROM dated
)
SELECT machine_id, count(sync_id) AS requests, count(latency_ms) AS answered,
       count(latency_ms) / nullif(count(sync_id), 0) AS answer_rate,
       list(latency_ms ORDER BY latency_ms NULLS LAST)[(count(latency_ms) + 1) // 2] AS median_latency_ms,
       max(first_ack_ts) AS last_answer_ts, coalesce(max(misses), 0) AS longest_miss_run
FROM machines LEFT JOIN runs USING (machine_id)
GROUP BY machine_id
