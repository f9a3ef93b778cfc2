-- uses: accepted_acks, requests
SELECT machine_id, machines.structure_id AS registered_site, acks.structure_id AS reported_site, count(*) AS acks,
       min(accepted_ts) AS first_ts, max(accepted_ts) AS last_ts
FROM accepted_acks acks JOIN requests ON req_id = sync_id JOIN machines USING (machine_id)
WHERE reported_site IS NOT NULL AND reported_site IS DISTINCT FROM registered_site
GROUP BY ALL
