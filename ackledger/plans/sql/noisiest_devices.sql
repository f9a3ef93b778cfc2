-- uses: decoded_records, labelled_acks
WITH counts AS (
    SELECT arrival_date, device_key, count(*) AS records, count(reject_reason) AS rejected,
           count(*) FILTER (NOT is_accepted) AS duplicates
    FROM (SELECT * FROM labelled_acks UNION ALL BY NAME SELECT * FROM decoded_records WHERE req_id IS NULL)
    WHERE device_key IS NOT NULL
    GROUP BY ALL
)
SELECT arrival_date,
       CAST(row_number() OVER (PARTITION BY arrival_date ORDER BY rejected + duplicates DESC, device_key) AS INTEGER)
           AS day_rank,
       device_key, records, rejected, duplicates
FROM counts
WHERE rejected + duplicates > 0
QUALIFY day_rank <= 10
