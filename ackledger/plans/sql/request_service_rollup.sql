-- uses: request_facts
WITH totals AS (
    SELECT CAST(make_timestamp(created_ms * 1000) AS DATE) AS request_date, trigger_type,
           count(*) AS requests, count(latency_ms) AS answered,
           list(latency_ms ORDER BY latency_ms) FILTER (acks > 0) AS latencies,
           avg(elapsed) FILTER (acks > 0) AS mean_duration_seconds
    FROM request_facts
    WHERE created_ms IS NOT NULL
    GROUP BY CUBE (request_date, trigger_type)
)
SELECT CASE
           WHEN request_date IS NULL AND trigger_type IS NULL THEN 'all'
           WHEN request_date IS NULL THEN 'type'
           WHEN trigger_type IS NULL THEN 'day'
           ELSE 'day_type'
       END AS grain,
       request_date, trigger_type, requests, answered,
       latencies[(answered * 50 + 99) // 100] AS p50_ms, latencies[(answered * 95 + 99) // 100] AS p95_ms,
       mean_duration_seconds
FROM totals
