-- uses: labelled_acks
SELECT req_id, accepted_ts, partition_id, msg_offset,
       make_timestamptz((accepted_ms + 120000) * 1000) AS expired_ts,
       make_timestamptz(max(arrival_ms) OVER inside * 1000) AS last_seen_ts,
       count(*) OVER inside - 1 AS duplicates
FROM labelled_acks
WINDOW inside AS (PARTITION BY req_id, accepted_ms)
QUALIFY is_accepted
