SELECT time_bucket(INTERVAL 10 MINUTES, event_time) AS window_start, cell_y, cell_x, count(*) AS messages,
       avg(speed_kmh) AS mean_speed, coalesce(any_value(known), 0) AS history_rows, any_value(usual) AS usual_speed,
       mean_speed < 0.5 * usual_speed AS slowdown
FROM (${messages})
LEFT JOIN (SELECT cell_y, cell_x, hour, count(*) AS known, avg(speed_kmh) AS usual FROM (${located_history}) GROUP BY ALL)
  USING (cell_y, cell_x, hour)
WHERE located AND speed_kmh IS NOT NULL AND abs(lag_us) <= 600000000
GROUP BY window_start, cell_y, cell_x
