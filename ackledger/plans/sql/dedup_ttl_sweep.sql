-- uses: window_starts, valid_acks
WITH counts AS (
    SELECT ttl_ms, count(*) AS windows FROM window_starts GROUP BY ttl_ms, req_id
    UNION ALL
    SELECT unnest([10000, 60000, 120000, 300000, 3600000, 21600000]), 0
)
SELECT CAST(ttl_ms AS BIGINT) AS ttl_ms, CAST(sum(windows) AS BIGINT) AS accepted,
       CAST((SELECT count(*) FROM valid_acks) - sum(windows) AS BIGINT) AS duplicates,
       count(*) FILTER (windows > 1) AS reaccepted_ids, max(windows) AS max_accepted
FROM counts
GROUP BY ttl_ms
