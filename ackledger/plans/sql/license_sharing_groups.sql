-- uses: valid_acks
WITH RECURSIVE pairs AS (
    SELECT DISTINCT source_id, license_id FROM valid_acks WHERE source_id IS NOT NULL AND license_id IS NOT NULL
), reach(source_id, other_id) AS (
    SELECT source_id, source_id FROM pairs
    UNION
    SELECT reach.source_id, shared.source_id
    FROM reach JOIN pairs own ON own.source_id = other_id JOIN pairs shared ON shared.license_id = own.license_id
), labels AS (
    SELECT source_id, min(other_id) AS group_id FROM reach GROUP BY source_id
)
SELECT DISTINCT source_id, group_id,
       count(DISTINCT source_id) OVER (PARTITION BY group_id) AS group_devices,
       count(DISTINCT license_id) OVER (PARTITION BY group_id) AS group_licenses
FROM labels JOIN pairs USING (source_id)
