SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing, lag(arrival_ts) OVER in_order AS before_ts, arrival_ts AS after_ts
FROM raw_acks
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
