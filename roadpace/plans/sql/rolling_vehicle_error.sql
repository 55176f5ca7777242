SELECT vehicle, point_time, count(*) OVER recent AS points, avg(abs(error)) OVER recent AS mae, max(abs(error)) OVER recent AS max_error
FROM (${compared_points})
WINDOW recent AS (PARTITION BY vehicle ORDER BY point_time RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND CURRENT ROW)
