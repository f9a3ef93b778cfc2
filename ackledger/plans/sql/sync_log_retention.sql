-- uses: updated_log, valid_acks
WITH activity AS (
    SELECT *,
           CAST(make_timestamp(epoch_us(max(greatest(cdt, udt, last_ack_ts)) OVER same_id)) AS DATE) AS active_date,
           bool_and(coalesce(new_status, 0) = 1) OVER same_id AS is_done
    FROM updated_log
    LEFT JOIN (SELECT req_id AS sync_id, max(arrival_ts) AS last_ack_ts FROM valid_acks GROUP BY req_id) USING (sync_id)
    WINDOW same_id AS (PARTITION BY sync_id)
)
SELECT sync_id, machine_id, cdt, new_status AS status, new_duration AS duration,
       CASE WHEN sync_id IS NOT NULL AND is_done AND active_date < (SELECT max(arrival_date) - 7 FROM decoded_records)
            THEN active_date END AS history_date
FROM activity
