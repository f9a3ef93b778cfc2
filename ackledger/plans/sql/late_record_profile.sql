WITH lateness AS (
    SELECT partition_id, max(arrival_ms) OVER (PARTITION BY partition_id ORDER BY msg_offset) - arrival_ms AS late_ms
    FROM (SELECT DISTINCT partition_id, msg_offset, epoch_us(arrival_ts) // 1000 AS arrival_ms FROM raw_acks)
)
SELECT partition_id, count(*) AS records, count(*) FILTER (late_ms > 0) AS late,
       count(*) FILTER (late_ms >= 120000) AS late_beyond_window,
       list(late_ms ORDER BY late_ms)[(count(*) * 99 + 99) // 100] AS p99_late_ms, max(late_ms) AS max_late_ms
FROM lateness
GROUP BY partition_id
