-- uses: valid_acks
WITH gaps AS (
    SELECT req_id, arrival_ms, arrival_ms - lag(arrival_ms) OVER (PARTITION BY req_id ORDER BY arrival_ms) AS gap_ms
    FROM valid_acks
), bursts AS (
    SELECT *, count(*) FILTER (gap_ms >= 300000) OVER (PARTITION BY req_id ORDER BY arrival_ms) AS burst FROM gaps
)
SELECT req_id, make_timestamptz(min(arrival_ms) * 1000) AS first_ts,
       make_timestamptz(max(arrival_ms) * 1000) AS last_ts,
       make_timestamptz((max(arrival_ms) + 300000) * 1000) AS expired_ts, count(*) AS acks
FROM bursts
GROUP BY req_id, burst
