WITH bodies AS (
  SELECT topic_partition, topic_offset, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
  FROM (${envelopes})),
entries AS (
  SELECT topic_partition, topic_offset, unnest(json_keys(body)) AS name, unnest(json_type(body, '$.*')) AS json_type,
         unnest(json_extract_string(body, '$.*')) AS content
  FROM bodies)
SELECT topic_partition, topic_offset, name,
       CASE WHEN json_type = 'VARCHAR' THEN 'string' WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type) END AS kind,
       CASE WHEN kind = 'string' THEN content END AS text,
       CASE WHEN kind = 'number' THEN TRY_CAST(content AS DOUBLE) END AS number
FROM entries
WHERE name NOT IN ('timestamp', 'id', 'type', 'latitude', 'longitude', 'speed_kmh', 'acceleration', 'distance', 'odometer', 'pos', 'ts')
