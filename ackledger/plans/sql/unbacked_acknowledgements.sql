-- uses: valid_acks
SELECT sync_id, min(cdt) AS created_ts, count(*) FILTER (status = 1) AS acknowledged_rows
FROM sync_log ANTI JOIN valid_acks ON req_id = sync_id
WHERE sync_id IS NOT NULL
GROUP BY sync_id
HAVING acknowledged_rows > 0
   AND epoch_us(created_ts) // 1000 >= (SELECT epoch_us(min(arrival_ts)) // 1000 FROM raw_acks)
   AND epoch_us(created_ts) // 1000 <= (SELECT epoch_us(max(arrival_ts)) // 1000 FROM raw_acks)
