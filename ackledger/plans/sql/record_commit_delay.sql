WITH records AS (
    SELECT DISTINCT partition_id, msg_offset, epoch_us(arrival_ts) // 1000 AS arrival_ms,
           CAST(make_timestamp(epoch_us(arrival_ts)) AS DATE) AS arrival_date
    FROM raw_acks
), commits AS (
    SELECT * FROM committed_offsets saved
    WHERE next_offset <= (SELECT max(msg_offset) + 1 FROM records WHERE partition_id = saved.partition_id)
), readings AS (
    SELECT *, unnest((SELECT list(DISTINCT group_id) FROM committed_offsets)) AS group_id FROM records
), waits AS (
    SELECT group_id, partition_id, arrival_date, msg_offset,
           arg_min(epoch_us(commit_ts) // 1000 - arrival_ms, commit_id) FILTER (next_offset > msg_offset) AS delay_ms,
           max(commit_id) FILTER (next_offset <= msg_offset) > min(commit_id) FILTER (next_offset > msg_offset) AS again
    FROM readings LEFT JOIN commits USING (group_id, partition_id)
    GROUP BY group_id, partition_id, arrival_date, msg_offset
)
SELECT group_id, partition_id, arrival_date,
       count(*) AS records, count(delay_ms) AS committed, count(*) FILTER (again) AS rewound,
       list(delay_ms ORDER BY delay_ms NULLS LAST)[(count(delay_ms) * 50 + 99) // 100] AS p50_delay_ms,
       list(delay_ms ORDER BY delay_ms NULLS LAST)[(count(delay_ms) * 95 + 99) // 100] AS p95_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM waits
GROUP BY group_id, partition_id, arrival_date
