SELECT vehicle, time_bucket(INTERVAL 1 MINUTE, point_time) AS minute_start, count(*) AS points,
       avg(speed_kmh) FILTER (isfinite(speed_kmh)) AS mean_speed, max(speed_kmh) FILTER (isfinite(speed_kmh)) AS max_speed,
       avg(prediction) FILTER (isfinite(prediction)) AS mean_prediction,
       arg_max(latitude, point_time) FILTER (located) AS last_latitude, arg_max(longitude, point_time) FILTER (located) AS last_longitude
FROM (${points}) GROUP BY vehicle, minute_start
