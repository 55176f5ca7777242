WITH examples AS MATERIALIZED (
  SELECT type AS model, split, [latitude, longitude, hour]::DOUBLE[] AS x, speed_kmh AS y FROM (${complete_history})),
training AS MATERIALIZED (
  SELECT model, x, y, ${default_penalty} FROM examples WHERE split = 'train' QUALIFY count(*) OVER (PARTITION BY model) >= 30)
SELECT m.model AS type, n AS train_rows, count(y) AS test_rows, weights[1] AS w_latitude, weights[2] AS w_longitude, weights[3] AS w_hour,
       sqrt(avg((intercept + list_dot_product(x, slopes) - y) ^ 2)) AS test_rmse
FROM (${elastic_net}) m LEFT JOIN examples e ON e.model = m.model AND split = 'test' GROUP BY m.model, n, weights
