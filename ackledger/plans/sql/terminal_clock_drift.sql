-- uses: parsed_readings
WITH skews AS (
    SELECT machine_id, epoch_ms(server_clock) AS server_ms, epoch_ms(utc_clock) - server_ms AS skew_ms
    FROM parsed_readings
    WHERE machine_id IS NOT NULL AND skew_ms IS NOT NULL
), medians AS (
    SELECT machine_id, list(skew_ms ORDER BY skew_ms)[(count(*) + 1) // 2] AS median_skew_ms FROM skews GROUP BY ALL
), judged AS (
    SELECT *, abs(skew_ms - median_skew_ms) <= 600000 AS fits FROM skews JOIN medians USING (machine_id)
)
SELECT machine_id, count(*) AS readings, median_skew_ms, count(*) FILTER (NOT fits) AS outliers,
       CASE WHEN count(DISTINCT server_ms) FILTER (fits) > 1
           THEN regr_slope(skew_ms - median_skew_ms, server_ms) FILTER (fits) * 86400000
       END AS drift_ms_per_day
FROM judged
GROUP BY machine_id, median_skew_ms
