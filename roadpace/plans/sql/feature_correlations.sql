WITH names AS (
  SELECT unnest(variables) AS name, generate_subscripts(variables, 1) AS slot
  FROM (SELECT ['acceleration', 'distance', 'hour', 'id_num', 'latitude', 'longitude', 'speed_kmh', 'timestamp_num', 'type_num'] AS variables)),
examples AS (
  SELECT [acceleration, distance, hour, id_num, latitude, longitude, speed_kmh, timestamp_num, type_num]::DOUBLE[] AS v
  FROM (${per_second_examples})),
pairs AS (
  SELECT a.name AS variable_a, b.name AS variable_b, v[a.slot] AS p, v[b.slot] AS q
  FROM names a JOIN names b ON a.slot < b.slot LEFT JOIN examples ON v[a.slot] + v[b.slot] IS NOT NULL)
SELECT variable_a, variable_b, count(p) AS n, CASE WHEN min(p) < max(p) AND min(q) < max(q) THEN corr(p, q) END AS correlation
FROM pairs GROUP BY variable_a, variable_b
