-- uses: valid_acks
SELECT partition_id, msg_offset, arrival_ts, coalesce(device_key, body_key) AS ack_key,
       req_id, source_id, structure_id, license_id, expiry_date, topic, duration, timestamp_type,
       try_cast(coalesce(body_time, '0') AS BIGINT) AS body_timestamp,
       make_timestamptz(1000 * CASE
           WHEN regexp_full_match(shift_time, '-?\d+') THEN
               CASE WHEN abs(CAST(shift_time AS HUGEINT)) <= 9223372036854775 THEN CAST(shift_time AS BIGINT) END
           WHEN regexp_matches(shift_time, 'T.*[Z+-]') THEN epoch_us(CAST(shift_time AS TIMESTAMPTZ)) // 1000
           ELSE epoch_us(CAST(shift_time AS TIMESTAMP)) // 1000
       END) AS shift_terminal_time
FROM valid_acks
