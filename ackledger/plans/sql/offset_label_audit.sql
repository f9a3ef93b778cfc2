-- uses: parsed_readings
SELECT *,
       CASE
           WHEN zone_seconds IS NULL OR label_seconds IS NULL THEN 'unknown'
           WHEN zone_seconds = label_seconds THEN 'agree'
           WHEN zone_seconds + label_seconds = 0 THEN 'sign_flipped'
           ELSE 'differ'
       END AS verdict
FROM (
    SELECT utc_offset, zone_id,
           CAST(epoch(timezone(region, timezone('UTC', server_clock)) - server_clock) + fixed_seconds AS INTEGER)
               AS zone_seconds,
           offset_seconds AS label_seconds, count(*) AS readings
    FROM parsed_readings
    GROUP BY ALL
)
