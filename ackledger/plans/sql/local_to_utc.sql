-- uses: parsed_readings
SELECT event_id, out_mode,
       CASE
           WHEN utc_clock IS NULL THEN NULL
           WHEN out_mode = 1 THEN strftime(utc_clock, '%Y-%m-%d %H:%M:%S.%g')
           WHEN out_mode = 0 THEN strftime(utc_clock, '%Y-%m-%d')
           ELSE terminal_time
       END AS converted
FROM parsed_readings
