-- Every message with its body's ten fields as text.
SELECT * EXCLUDE (text, body), body IS NOT NULL AS well_formed,
       body ->> 'timestamp' AS timestamp, body ->> 'id' AS id, body ->> 'type' AS type,
       body ->> 'latitude' AS latitude, body ->> 'longitude' AS longitude, body ->> 'speed_kmh' AS speed_kmh,
       body ->> 'acceleration' AS acceleration, body ->> 'distance' AS distance,
       body ->> 'odometer' AS odometer, body ->> 'pos' AS pos
FROM (
  -- Numbers are quoted first so that they keep their spelling.
  SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
                 THEN regexp_replace(text, '("\w+"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') END AS body
  FROM (${envelopes}))
