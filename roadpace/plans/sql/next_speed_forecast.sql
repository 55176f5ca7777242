WITH candidates AS (${complete_history}),
examples AS MATERIALIZED (
  SELECT 0 AS model, row_id, split, [latitude, longitude, speed_kmh, acceleration, distance] AS x, lead(speed_kmh) OVER timeline AS y
  FROM (${latest_rows}) WINDOW timeline AS (PARTITION BY id ORDER BY event_time)
  QUALIFY lead(event_time) OVER timeline <= event_time + INTERVAL 60 SECONDS AND acceleration + distance IS NOT NULL),
training AS MATERIALIZED (SELECT model, x, y, ${default_penalty} FROM examples WHERE split = 'train')
SELECT row_id, y AS next_speed, intercept + list_dot_product(x, slopes) AS prediction
FROM examples JOIN (${elastic_net}) USING (model) WHERE split = 'test'
