-- The records that the main job's reader group has yet to read.
WITH positions AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM committed_offsets
    WHERE group_id = 'ack_sync'
    GROUP BY partition_id
)
SELECT raw_acks.*
FROM raw_acks LEFT JOIN positions USING (partition_id)
QUALIFY next_offset IS NULL
     OR msg_offset >= next_offset
     OR next_offset > max(msg_offset) OVER (PARTITION BY partition_id) + 1
