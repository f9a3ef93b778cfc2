-- uses: accepted_acks
SELECT make_timestamptz(accepted_ms // 3600000 * 3600000000) AS hour_ts, count(*) AS accepted, max(open) AS peak_open,
       first(accepted_ts ORDER BY open DESC, accepted_ts) AS peak_ts
FROM (
    SELECT *, count(*) OVER (ORDER BY accepted_ms RANGE BETWEEN 119999 PRECEDING AND CURRENT ROW) AS open
    FROM accepted_acks
)
GROUP BY hour_ts
