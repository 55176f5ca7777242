WITH scored AS (${complete_history})
SELECT split, count(*) AS n, sqrt(avg((prediction - speed_kmh) ^ 2)) AS rmse, avg(abs(prediction - speed_kmh)) AS mae,
       CASE WHEN min(speed_kmh) < max(speed_kmh) THEN 1 - avg((prediction - speed_kmh) ^ 2) / var_pop(speed_kmh) END AS r2
FROM (${per_second_scores}) GROUP BY split
