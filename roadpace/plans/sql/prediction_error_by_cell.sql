SELECT floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x, count(*) AS points, count(DISTINCT vehicle) AS vehicles,
       avg(speed_kmh) AS mean_speed, avg(prediction) AS mean_prediction, sqrt(avg(error ^ 2)) AS rmse
FROM (${compared_points}) WHERE located GROUP BY cell_y, cell_x
