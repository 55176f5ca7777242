WITH dated AS MATERIALIZED (SELECT *, event_time::DATE AS day FROM (${complete_history})),
subjects AS MATERIALIZED (
  SELECT d.day AS model, dated.*, dated.day < d.day AS trains
  FROM (SELECT DISTINCT day FROM dated) d JOIN dated ON dated.day BETWEEN d.day - 7 AND d.day
  QUALIFY count(*) FILTER (trains) OVER (PARTITION BY d.day) >= 50),
teaching AS (SELECT * FROM subjects WHERE trains),
examples AS MATERIALIZED (${indexed}),
training AS MATERIALIZED (SELECT model, hourly AS x, speed_kmh AS y, ${default_penalty} FROM examples WHERE trains)
SELECT model AS day, n AS train_rows, count(*) AS test_rows, sqrt(avg(error ^ 2)) AS rmse, avg(abs(error)) AS mae,
       sqrt(avg((mean_y - speed_kmh) ^ 2)) AS baseline_rmse
FROM (SELECT *, intercept + list_dot_product(hourly, slopes) - speed_kmh AS error
      FROM examples JOIN (${elastic_net}) USING (model) WHERE NOT trains)
GROUP BY model, n
