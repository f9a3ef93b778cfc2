-- uses: valid_acks
WITH orphans AS (
    SELECT req_id, count(*) AS acks, make_timestamptz(min(arrival_ms) * 1000) AS first_seen_ts
    FROM valid_acks ANTI JOIN sync_log ON req_id = sync_id
    GROUP BY req_id
)
SELECT req_id, min(log.sync_id) AS sync_id, count(DISTINCT log.sync_id) AS candidates,
       CASE
           WHEN trim(req_id, ' ') = trim(min(log.sync_id), ' ') THEN 'padding'
           WHEN lower(req_id) = lower(min(log.sync_id)) THEN 'case'
           ELSE 'padding_and_case'
       END AS difference,
       acks, first_seen_ts
FROM orphans JOIN sync_log log ON lower(trim(req_id, ' ')) = lower(trim(log.sync_id, ' '))
GROUP BY req_id, acks, first_seen_ts
