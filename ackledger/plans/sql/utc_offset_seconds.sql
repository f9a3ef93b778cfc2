-- uses: parsed_readings
SELECT event_id, utc_offset, offset_seconds, offset_seconds IS NOT NULL AS usable FROM parsed_readings
