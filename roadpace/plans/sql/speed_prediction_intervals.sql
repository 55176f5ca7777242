WITH scored AS (SELECT * FROM (${complete_history}) WHERE split = 'test'),
predicted AS MATERIALIZED (${hourly_scores}),
margins AS (
  SELECT type, list_sort(list(abs(prediction - speed_kmh)))[((count(*) + 1) * 90 + 99) // 100] AS margin
  FROM predicted WHERE bucket < 90 GROUP BY type)
SELECT row_id, type, speed_kmh, prediction, prediction - margin AS lower_kmh, prediction + margin AS upper_kmh
FROM predicted LEFT JOIN margins USING (type) WHERE bucket >= 90
