-- uses: request_facts
WITH hours AS (
    SELECT unnest(generate_series(
        (epoch_us(min(arrival_ts)) + 3599999999) // 3600000000, epoch_us(max(arrival_ts)) // 3600000000
    )) * 3600000 AS hour_ms
    FROM raw_acks
)
SELECT make_timestamptz(hour_ms * 1000) AS hour_ts, count(sync_id) AS open_requests,
       count(*) FILTER (trigger_type = 4) AS open_locks, count(DISTINCT machine_id) AS waiting_machines
FROM hours LEFT JOIN request_facts ON created_ms <= hour_ms AND coalesce(first_ack_ms > hour_ms, true)
GROUP BY hour_ms
