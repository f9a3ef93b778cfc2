-- uses: decoded_records, labelled_acks, ack_outcomes
WITH fates AS (
    SELECT arrival_date, reject_reason AS fate FROM decoded_records WHERE reject_reason IS NOT NULL
    UNION ALL
    SELECT arrival_date, 'duplicate' FROM labelled_acks WHERE NOT is_accepted
    UNION ALL
    SELECT CAST(make_timestamp(epoch_us(event_ts)) AS DATE), outcome FROM ack_outcomes WHERE kind = 'ack'
)
SELECT arrival_date, count(*) AS records,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'missing_req_id') AS missing_req_id,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'no_log_row') AS no_log_row,
       count(*) FILTER (fate = 'null_timestamp') AS null_timestamp,
       count(*) FILTER (fate = 'acked') AS acked,
       count(*) FILTER (fate = 'acked_lock') AS acked_lock
FROM fates
GROUP BY arrival_date
