-- When each id's windows start, for each of several window lengths.
-- uses: valid_acks
WITH RECURSIVE instants AS (
    SELECT DISTINCT req_id, arrival_ms, unnest([10000, 60000, 120000, 300000, 3600000, 21600000]) AS ttl_ms
    FROM valid_acks
), hops AS MATERIALIZED (
    SELECT here.*, next.arrival_ms AS next_ms
    FROM instants here ASOF JOIN instants next
      ON here.req_id = next.req_id AND here.ttl_ms = next.ttl_ms AND here.arrival_ms + here.ttl_ms <= next.arrival_ms
), starts(req_id, ttl_ms, arrival_ms) AS (
    SELECT req_id, ttl_ms, min(arrival_ms) FROM instants GROUP BY req_id, ttl_ms
    UNION ALL
    SELECT req_id, ttl_ms, next_ms FROM starts JOIN hops USING (req_id, ttl_ms, arrival_ms)
)
SELECT req_id, ttl_ms, arrival_ms AS accepted_ms FROM starts
