-- uses: accepted_acks
SELECT source_id, license_id, count(*) AS acks, min(accepted_ts) AS first_ts, max(accepted_ts) AS last_ts,
       CAST(max(arrival_date - try_cast(expiry_date AS DATE)) AS INTEGER) AS max_days_over
FROM accepted_acks
WHERE source_id IS NOT NULL AND license_id IS NOT NULL
  AND regexp_full_match(expiry_date, '\d{4}-\d\d-\d\d') AND expiry_date >= '0001'
  AND arrival_date > try_cast(expiry_date AS DATE)
GROUP BY ALL
