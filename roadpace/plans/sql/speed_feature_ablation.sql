WITH examples AS MATERIALIZED (
  SELECT left_out AS model, split, speed_kmh AS y, list_filter(x, lambda value, slot: ${feature_names}[slot] <> left_out) AS x
  FROM (${per_second_examples}), unnest(['none'] || ${feature_names}) names(left_out)),
training AS MATERIALIZED (SELECT model, x, y, ${default_penalty} FROM examples WHERE split = 'train'),
errors AS (
  SELECT model, split, (intercept + list_dot_product(x, slopes) - y) ^ 2 AS squared FROM examples JOIN (${elastic_net}) USING (model))
SELECT model AS left_out, sqrt(avg(squared) FILTER (split = 'train')) AS train_rmse, sqrt(avg(squared) FILTER (split = 'test')) AS test_rmse
FROM errors GROUP BY model
