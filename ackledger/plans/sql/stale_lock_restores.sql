-- uses: lock_writes
SELECT expiry.machine_id, expiry.req_id, expiry.event_ts, expiry.lock_value AS stale_value,
       newer.req_id AS newer_req_id, newer.lock_value AS newer_value,
       (
           SELECT epoch_ms(min(later.event_ts)) FROM lock_writes later
           WHERE later.machine_id = expiry.machine_id AND later.write_no > expiry.write_no
             AND later.lock_value <> expiry.lock_value
       ) - epoch_ms(expiry.event_ts) AS wrong_ms
FROM lock_writes expiry ASOF JOIN (SELECT * FROM lock_writes WHERE kind = 'ack') newer
  ON expiry.machine_id = newer.machine_id AND expiry.write_no > newer.write_no
WHERE expiry.kind = 'expired' AND expiry.machine_known AND expiry.lock_value <> newer.lock_value
