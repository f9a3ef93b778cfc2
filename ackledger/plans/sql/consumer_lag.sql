WITH records AS (
    SELECT DISTINCT partition_id, msg_offset, arrival_ts FROM raw_acks
), readers AS (
    SELECT partition_id, min(msg_offset) AS lowest, max(msg_offset) AS highest,
           unnest((SELECT list(DISTINCT group_id) FROM committed_offsets)) AS group_id
    FROM records
    GROUP BY partition_id
), positions AS (
    SELECT group_id, partition_id, arg_max(next_offset, commit_id) AS position,
           coalesce(position NOT BETWEEN lowest AND highest + 1, true) AS from_earliest
    FROM readers LEFT JOIN committed_offsets USING (group_id, partition_id)
    GROUP BY group_id, partition_id, lowest, highest
)
SELECT group_id, partition_id, position AS next_offset, from_earliest,
       count(*) FILTER (from_earliest OR msg_offset >= position) AS unread,
       min(arrival_ts) FILTER (from_earliest OR msg_offset >= position) AS oldest_unread_ts
FROM positions JOIN records USING (partition_id)
GROUP BY group_id, partition_id, position, from_earliest
