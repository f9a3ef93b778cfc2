-- uses: valid_acks, payload_members
SELECT name AS field_name, json_type, count(*) AS acks, min(arrival_ts) AS first_seen_ts,
       max(arrival_ts) AS last_seen_ts, known
FROM valid_acks JOIN (
    SELECT * FROM payload_members QUALIFY member_no = max(member_no) OVER (PARTITION BY payload, name)
) USING (payload)
GROUP BY ALL
