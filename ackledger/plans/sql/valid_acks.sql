-- uses: decoded_records
SELECT * FROM decoded_records WHERE req_id IS NOT NULL
