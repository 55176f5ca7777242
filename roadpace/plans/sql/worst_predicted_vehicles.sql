SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(mae, 6) DESC, vehicle)::INT AS position, vehicle, points, mae
FROM (SELECT point_time::DATE AS day, vehicle, count(*) AS points, avg(abs(error)) AS mae FROM (${compared_points}) GROUP BY day, vehicle)
WHERE points >= 20 QUALIFY position <= 10
