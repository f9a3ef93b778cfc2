-- Every record with its payload fields as text, and why it is rejected if it is.
-- uses: payload_objects, payload_members
WITH fields AS (
    SELECT payload,
           bool_or(CASE
               WHEN known AND json_type IN ('object', 'array') THEN true
               WHEN value IS NULL OR name NOT IN ('partition', 'offset', 'timestamp', 'shiftTerminalTime') THEN false
               WHEN regexp_full_match(value, '-?\d+') THEN
                   try_cast(value AS BIGINT) IS NULL OR name = 'partition' AND try_cast(value AS INTEGER) IS NULL
               WHEN name = 'shiftTerminalTime' THEN
                   NOT regexp_full_match(value, '\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
                   OR try_cast(value[:10] AS DATE) IS NULL
               ELSE true
           END) AS mistyped,
           arg_max_null(value, member_no) FILTER (name IN ('req_id', 'reqId')) AS last_id,
           arg_max_null(value, member_no) FILTER (name IN ('source_id', 'sourceId')) AS source_id,
           arg_max_null(value, member_no) FILTER (name IN ('structure_id', 'structureId')) AS structure_id,
           arg_max_null(value, member_no) FILTER (name IN ('license_id', 'licenseId')) AS license_id,
           arg_max_null(value, member_no) FILTER (name IN ('expiry_date', 'expiryDate')) AS expiry_date,
           arg_max_null(value, member_no) FILTER (name = 'topic') AS topic,
           arg_max_null(value, member_no) FILTER (name = 'key') AS body_key,
           arg_max_null(value, member_no) FILTER (name = 'duration') AS duration,
           arg_max_null(value, member_no) FILTER (name = 'timestampType') AS timestamp_type,
           arg_max_null(value, member_no) FILTER (name = 'timestamp') AS body_time,
           arg_max_null(value, member_no) FILTER (name = 'shiftTerminalTime') AS shift_time
    FROM payload_members
    GROUP BY payload
)
SELECT raw_acks.*,
       fields.* EXCLUDE (payload, mistyped, last_id),
       epoch_us(arrival_ts) // 1000 AS arrival_ms,
       CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS arrival_date,
       CASE WHEN object IS NULL OR mistyped THEN 'malformed' WHEN last_id IS NULL THEN 'missing_req_id' END
           AS reject_reason,
       CASE WHEN reject_reason IS NULL THEN last_id END AS req_id,
       coalesce(try(decode(msg_key)), regexp_replace(CAST(msg_key AS VARCHAR), '\\x[89A-F].', chr(65533), 'g'))
           AS device_key
FROM raw_acks LEFT JOIN payload_objects USING (payload) LEFT JOIN fields USING (payload)
