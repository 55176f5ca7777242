-- The rows of `subjects` with their indices in the dictionaries of `teaching`, and both feature lists.
WITH entries AS MATERIALIZED (${dictionary}),
sizes AS (
  SELECT model, count(*) FILTER (field = 'id') AS ids, count(*) FILTER (field = 'timestamp') AS seconds,
         count(*) FILTER (field = 'type') AS types
  FROM entries GROUP BY model)
SELECT s.*,
       coalesce(i.label_index, ids, 0) AS id_num,
       coalesce(t.label_index, seconds, 0) AS timestamp_num,
       coalesce(k.label_index, types, 0) AS type_num,
       [latitude, longitude, timestamp_num, id_num, type_num]::DOUBLE[] AS per_second,
       [latitude, longitude, hour, id_num, type_num]::DOUBLE[] AS hourly
FROM subjects s
LEFT JOIN sizes ON sizes.model = s.model
LEFT JOIN entries i ON (i.model, i.field, i.label) = (s.model, 'id', s.id)
LEFT JOIN entries t ON (t.model, t.field, t.label) = (s.model, 'timestamp', s.event_second)
LEFT JOIN entries k ON (k.model, k.field, k.label) = (s.model, 'type', s.type)
