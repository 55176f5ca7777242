SELECT 5 * floor(prediction / 5) AS band_start, count(*) AS points, avg(prediction) AS mean_prediction, avg(speed_kmh) AS mean_speed,
       median(speed_kmh) AS median_speed, avg((speed_kmh < 15)::INT) AS congested_share
FROM (${compared_points}) GROUP BY band_start
