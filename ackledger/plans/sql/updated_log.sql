-- Every log row with its status and duration after all acks.
-- uses: valid_acks, requests
SELECT log.*,
       CASE WHEN elapsed IS NULL THEN status ELSE 1 END AS new_status,
       coalesce(elapsed_text, duration) AS new_duration
FROM sync_log log
LEFT JOIN (SELECT * FROM requests WHERE sync_id IN (SELECT req_id FROM valid_acks)) USING (sync_id)
