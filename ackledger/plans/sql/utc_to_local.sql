-- uses: parsed_readings
SELECT event_id,
       strftime(timezone(region, timezone('UTC', server_clock)) + to_seconds(fixed_seconds), '%Y-%m-%d %H:%M:%S')
           AS local_time
FROM parsed_readings
