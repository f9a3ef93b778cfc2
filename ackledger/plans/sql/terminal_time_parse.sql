-- uses: parsed_readings
SELECT event_id, local_ts FROM parsed_readings
