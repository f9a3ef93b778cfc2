-- uses: valid_acks
WITH stored AS (
    SELECT * FROM sync_log
    WHERE sync_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sync_id ORDER BY cdt, udt, machine_id, trigger_type, trigger_ref) = 1
), winners AS (
    SELECT source_id, machine_id, count(DISTINCT sync_id) AS votes,
           CAST(sum(count(DISTINCT sync_id)) OVER (PARTITION BY source_id) AS BIGINT) AS device_votes
    FROM valid_acks JOIN stored ON req_id = sync_id
    WHERE machine_id IS NOT NULL
    GROUP BY source_id, machine_id
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY count(DISTINCT sync_id) DESC, machine_id) = 1
), first_devices AS (
    SELECT req_id AS sync_id, first(source_id ORDER BY arrival_ms, partition_id, msg_offset) AS source_id
    FROM valid_acks
    WHERE source_id IS NOT NULL
    GROUP BY req_id
)
SELECT sync_id, coalesce(trigger_type, 0) AS trigger_type, source_id, winners.machine_id,
       coalesce(votes, 0) AS votes, coalesce(device_votes, 0) AS device_votes
FROM stored LEFT JOIN first_devices USING (sync_id) LEFT JOIN winners USING (source_id)
WHERE stored.machine_id IS NULL
