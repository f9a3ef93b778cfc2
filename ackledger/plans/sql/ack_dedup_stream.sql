-- uses: ack_events, ack_duplicates
SELECT req_id, kind, event_ts, accepted_ts, partition_id, msg_offset FROM ack_events
UNION ALL
SELECT req_id, 'duplicate', seen_ts, accepted_ts, partition_id, msg_offset FROM ack_duplicates
