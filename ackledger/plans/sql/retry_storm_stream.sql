-- uses: valid_acks
SELECT source_id, make_timestamptz(step * 300000000) AS window_start, count(*) AS acks,
       count(DISTINCT req_id) AS requests
FROM (SELECT *, arrival_ms // 300000 - unnest([0, 1]) AS step FROM valid_acks WHERE source_id IS NOT NULL)
GROUP BY source_id, step
HAVING count(*) - count(DISTINCT req_id) >= 10
