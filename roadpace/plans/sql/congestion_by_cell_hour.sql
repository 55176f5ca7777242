SELECT cell_y, cell_x, hour AS hour_of_day, count(*) AS readings, count(DISTINCT id) AS vehicles,
       avg(speed_kmh) AS mean_speed, avg(congested) AS congested_share
FROM (${located_history}) GROUP BY cell_y, cell_x, hour
