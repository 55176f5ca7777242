WITH live AS MATERIALIZED (SELECT *, record_time::DATE AS day FROM (${messages}) WHERE located AND scorable),
known AS (SELECT * FROM (${complete_history}) UNION ALL BY NAME SELECT * FROM live WHERE complete),
teaching AS MATERIALIZED (
  SELECT d.day AS model, known.*, true AS trains FROM (SELECT DISTINCT day FROM live) d JOIN known ON coalesce(known.day < d.day, true)),
subjects AS (SELECT * FROM teaching UNION ALL BY NAME SELECT day AS model, *, false AS trains FROM live),
examples AS MATERIALIZED (${indexed}),
training AS MATERIALIZED (SELECT model, hourly AS x, speed_kmh AS y, ${default_penalty} FROM examples WHERE trains)
SELECT topic_partition, topic_offset, model AS model_date, n AS train_rows, intercept + list_dot_product(hourly, slopes) AS prediction
FROM examples JOIN (${elastic_net}) USING (model) WHERE NOT trains
