-- Every log row with the duration that its own times give.
SELECT *,
       epoch_us(cdt) // 1000 AS created_ms,
       CAST(abs(floor((created_ms - epoch_us(udt) // 1000) / 1000)) AS BIGINT) AS elapsed,
       printf('%02d:%02d:%02d', elapsed // 3600, elapsed // 60 % 60, elapsed % 60) AS elapsed_text
FROM sync_log
