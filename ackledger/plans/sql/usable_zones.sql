-- Each usable zone that the tables name, as a region or as a fixed number of seconds ahead of UTC.
WITH parts AS (
    SELECT zone_id,
           regexp_full_match(zone_id, '(UTC|GMT|UT)?[+-](\d{1,2}|\d{4}|\d{6}|\d\d:\d\d(:\d\d)?)') AS is_offset,
           regexp_replace(zone_id, '\D', '', 'g') AS digits,
           try_cast(digits[1:2] AS INTEGER) AS hh,
           coalesce(try_cast(digits[3:4] AS INTEGER), 0) AS mm,
           coalesce(try_cast(digits[5:6] AS INTEGER), 0) AS ss
    FROM (SELECT zone_id FROM terminal_times UNION SELECT zone_id FROM structure_zones)
)
SELECT zone_id, 'UTC' AS region, (hh * 3600 + mm * 60 + ss) * if(contains(zone_id, '-'), -1, 1) AS fixed_seconds
FROM parts
WHERE is_offset AND mm < 60 AND ss < 60 AND hh * 3600 + mm * 60 + ss <= 64800
UNION ALL
SELECT zone_id, if(zone_id IN ('Z', 'UT'), 'UTC', zone_id), 0
FROM parts
WHERE zone_id IN ('Z', 'UT', 'UTC', 'GMT', 'UCT', 'CET', 'EET', 'MET', 'WET', 'PRC', 'ROK')
   OR length(zone_id) <> 3 AND NOT is_offset AND zone_id IN (SELECT name FROM pg_timezone_names())
