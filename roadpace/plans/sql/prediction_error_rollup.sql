SELECT ['day_type', 'day', 'type', 'all'][grouping(day, type) + 1] AS level, day, type, count(*) AS points,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error ^ 2)) AS rmse
FROM (SELECT point_time::DATE AS day, CASE WHEN isfinite(type) THEN type END AS type, error FROM (${compared_points}))
GROUP BY CUBE (day, type) HAVING count(*) > 0
