SELECT partition_id, CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS arrival_date, count(*) AS records,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       CAST(sum(coalesce(octet_length(payload), 0)) AS BIGINT) AS payload_bytes
FROM (SELECT DISTINCT * FROM raw_acks)
GROUP BY ALL
