-- uses: valid_acks
WITH reports AS (
    SELECT DISTINCT source_id, arrival_ts, partition_id, msg_offset, license_id, expiry_date
    FROM valid_acks
    WHERE source_id IS NOT NULL AND license_id IS NOT NULL
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY source_id ORDER BY arrival_ts, partition_id, msg_offset) AS report_no,
           report_no - row_number() OVER (
               PARTITION BY source_id, license_id, expiry_date ORDER BY arrival_ts, partition_id, msg_offset
           ) AS run
    FROM reports
)
SELECT source_id, row_number() OVER in_order AS period_no, license_id, expiry_date, min(arrival_ts) AS valid_from,
       lead(min(arrival_ts)) OVER in_order AS valid_to, count(*) AS acks
FROM runs
GROUP BY source_id, license_id, expiry_date, run
WINDOW in_order AS (PARTITION BY source_id ORDER BY min(report_no))
