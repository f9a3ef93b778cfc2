-- The strict JSON object at the start of each distinct payload that has one.
WITH texts AS (
    SELECT DISTINCT payload, decode(payload, 'replace') AS text FROM raw_acks WHERE payload IS NOT NULL
), prefixes AS (
    SELECT payload, string_split(text, '}') AS pieces, unnest(range(1, len(pieces))) AS braces FROM texts
), candidates AS (
    SELECT payload, array_to_string(pieces[1:braces], '}') || '}' AS object FROM prefixes
)
SELECT payload, object
FROM candidates
WHERE regexp_matches(object, '^[ \t\r\n]*\{')
  AND json_valid(object)
  AND starts_with(hex(payload), hex(object))
  AND NOT regexp_matches(regexp_replace(object, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
