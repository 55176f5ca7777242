WITH usable AS MATERIALIZED (SELECT *, record_time::DATE AS record_day FROM (${messages}) WHERE complete AND located),
busy_days AS (SELECT record_day FROM usable GROUP BY record_day QUALIFY count(*) >= 0.1 * max(count(*)) OVER ()),
live AS MATERIALIZED (
  SELECT *, record_day = (SELECT max(record_day) FROM busy_days) AS on_trial FROM usable
  WHERE record_day <= (SELECT max(record_day) FROM busy_days)),
past AS MATERIALIZED (${complete_history}),
teaching AS MATERIALIZED (
  SELECT 'current' AS model, *, true AS trains FROM past WHERE split = 'train'
  UNION ALL BY NAME SELECT 'candidate' AS model, *, true AS trains FROM past
  UNION ALL BY NAME SELECT 'candidate' AS model, *, true AS trains FROM live WHERE NOT on_trial),
subjects AS (
  SELECT * FROM teaching
  UNION ALL BY NAME SELECT unnest(['current', 'candidate']) AS model, *, false AS trains
  FROM live ANTI JOIN teaching USING (id, event_time) WHERE on_trial),
examples AS MATERIALIZED (${indexed}),
training AS MATERIALIZED (SELECT model, hourly AS x, speed_kmh AS y, ${default_penalty} FROM examples WHERE trains),
trial AS (
  SELECT model, n AS train_rows, count(*) AS trial_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
  FROM (SELECT model, n, intercept + list_dot_product(hourly, slopes) - speed_kmh AS error
        FROM examples JOIN (${elastic_net}) USING (model) WHERE NOT trains)
  GROUP BY model, n)
SELECT *, (trial_rows >= 30 AND sum(CASE model WHEN 'current' THEN rmse ELSE -rmse END) OVER () > 0.001) = (model = 'candidate') AS serving,
       trial_rows >= 30 AS decided
FROM trial QUALIFY count(*) OVER () = 2
