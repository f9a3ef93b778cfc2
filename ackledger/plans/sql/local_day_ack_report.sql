-- uses: accepted_acks, usable_zones
SELECT structure_id,
       CAST(timezone(coalesce(region, 'UTC'), accepted_ts) + to_seconds(coalesce(fixed_seconds, 0)) AS DATE)
           AS local_date,
       region IS NOT NULL AS zone_known, count(*) AS accepted, count(DISTINCT req_id) AS requests,
       count(DISTINCT source_id) AS devices
FROM accepted_acks LEFT JOIN structure_zones USING (structure_id) LEFT JOIN usable_zones USING (zone_id)
WHERE structure_id IS NOT NULL
GROUP BY ALL
