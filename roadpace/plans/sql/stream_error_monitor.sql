WITH scored AS (SELECT * FROM (${messages}) WHERE located AND speed_kmh IS NOT NULL)
SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS messages, avg(speed_kmh) AS mean_speed, avg(prediction) AS mean_prediction,
       sqrt(avg((prediction - speed_kmh) ^ 2)) AS rmse, avg(abs(prediction - speed_kmh)) AS mae
FROM (${hourly_scores}) GROUP BY ALL
