-- uses: lock_history
WITH days AS (
    SELECT unnest(generate_series(epoch_us(min(arrival_ts)) // 86400000000, epoch_us(max(arrival_ts)) // 86400000000))
           * 86400000 AS day_ms
    FROM raw_acks
)
SELECT machine_id, CAST(make_timestamp(day_ms * 1000) AS DATE) AS lock_date,
       CAST(sum(least(epoch_ms(valid_to), day_ms + 86400000) - greatest(epoch_ms(valid_from), day_ms)) AS BIGINT)
           AS locked_ms
FROM lock_history JOIN days ON greatest(epoch_ms(valid_from), day_ms) < least(epoch_ms(valid_to), day_ms + 86400000)
WHERE is_lock <> 0
GROUP BY ALL
