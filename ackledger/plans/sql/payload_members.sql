-- Every top-level member of those objects, in document order.
-- uses: payload_objects
SELECT payload,
       member.id AS member_no,
       member.key AS name,
       member.value ->> '$' AS value,
       CASE member.type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array'
           ELSE 'number'
       END AS json_type,
       name IN (
           'req_id', 'reqId', 'source_id', 'sourceId', 'structure_id', 'structureId', 'license_id', 'licenseId',
           'expiry_date', 'expiryDate', 'topic', 'key', 'duration', 'timestampType',
           'partition', 'offset', 'timestamp', 'shiftTerminalTime'
       ) AS known
FROM payload_objects, LATERAL json_each(object) AS member
