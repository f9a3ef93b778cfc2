-- uses: parsed_readings
SELECT event_id, machine_id, timezone('UTC', utc_clock) AS utc_ts, CAST(utc_clock AS DATE) AS utc_date,
       strftime(timezone(region, utc_ts) + to_seconds(fixed_seconds), '%Y-%m-%d %H:%M:%S') AS zone_time,
       CASE WHEN local_ts IS NULL THEN 'bad_time' WHEN offset_seconds IS NULL THEN 'bad_offset' END AS reject_reason
FROM parsed_readings
