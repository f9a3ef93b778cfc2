-- uses: valid_acks
SELECT source_id, arrival_ts AS last_seen_ts, arrival_ts + INTERVAL 24 HOUR AS alert_ts,
       lead(arrival_ts) OVER (PARTITION BY source_id ORDER BY arrival_ts) AS back_ts
FROM valid_acks
WHERE source_id IS NOT NULL
QUALIFY coalesce(back_ts, (SELECT max(arrival_ts) FROM raw_acks)) >= alert_ts
