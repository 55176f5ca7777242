WITH names AS (
  SELECT unnest(columns) AS column_name, generate_subscripts(columns, 1) AS slot
  FROM (SELECT ['latitude', 'longitude', 'speed_kmh', 'acceleration', 'distance', 'odometer', 'pos',
                'congested', 'id_num', 'timestamp_num', 'type_num'] AS columns)),
cells AS (
  SELECT unnest(v) AS value, generate_subscripts(v, 1) AS slot
  FROM (SELECT [${measures}, congested, id_num, timestamp_num, type_num]::DOUBLE[] AS v FROM (${per_second_examples})))
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM names LEFT JOIN cells USING (slot) GROUP BY column_name
