WITH bodies AS (
  SELECT record_time, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body FROM (${envelopes})),
entries AS (SELECT record_time, unnest(json_keys(body)) AS name, unnest(json_type(body, '$.*')) AS json_type FROM bodies)
SELECT name,
       CASE WHEN json_type = 'VARCHAR' THEN 'string' WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type) END AS kind,
       name IN ('timestamp', 'id', 'type', 'latitude', 'longitude', 'speed_kmh', 'acceleration', 'distance', 'odometer', 'pos') AS known,
       count(*) AS messages, min(record_time) AS first_seen, max(record_time) AS last_seen
FROM entries GROUP BY ALL
