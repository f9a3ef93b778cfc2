-- uses: decoded_records
SELECT make_timestamptz(arrival_ms // 300000 * 300000000) AS window_start, partition_id, count(*) AS records,
       count(req_id) AS valid_acks, count(*) FILTER (reject_reason = 'malformed') AS malformed,
       count(*) FILTER (reject_reason = 'missing_req_id') AS missing_req_id,
       CAST(sum(coalesce(octet_length(payload), 0)) AS BIGINT) AS payload_bytes
FROM decoded_records
GROUP BY ALL
