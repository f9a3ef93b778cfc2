SELECT msg_key, payload, partition_id, msg_offset, arrival_ts FROM raw_acks
