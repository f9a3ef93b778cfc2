-- Every clock reading with its two times, its offset label and its zone parsed.
-- uses: usable_zones
WITH clocks AS MATERIALIZED (
    SELECT text,
           try_cast(text[1:8] || '01' AS DATE) AS month,
           least(month + (try_cast(text[9:10] AS INTEGER) - 1), last_day(month))
               + try_cast(text[12:] AS INTERVAL) AS shown
    FROM (SELECT terminal_time AS text FROM terminal_times UNION SELECT utc_time FROM terminal_times)
    WHERE text >= '0001' AND regexp_full_match(
        text, '\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01]) (([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?|24:00:00(\.0+)?)'
    )
), labels AS (
    SELECT DISTINCT utc_offset,
           string_split_regex(utc_offset, '[-+:]') AS pieces,
           CASE WHEN regexp_full_match(pieces[2], '\d+') AND regexp_full_match(pieces[3], '\d+')
               THEN CAST(pieces[2] AS DOUBLE) * 3600 + CAST(pieces[3] AS DOUBLE) * 60
           END AS size
    FROM terminal_times
)
SELECT terminal_times.*, region, fixed_seconds, device.shown AS local_ts, server.shown AS server_clock,
       CAST(CASE WHEN size <= 64800 THEN size * if(starts_with(utc_offset, 'UTC+'), 1, -1) END AS INTEGER)
           AS offset_seconds,
       date_trunc('millisecond', local_ts - to_seconds(offset_seconds)) AS utc_clock
FROM terminal_times
LEFT JOIN labels USING (utc_offset)
LEFT JOIN usable_zones USING (zone_id)
LEFT JOIN clocks device ON device.text = terminal_time AND length(device.text) IN (19, 23, 26)
LEFT JOIN clocks server ON server.text = utc_time AND length(server.text) = 21
