SELECT topic_partition, topic_offset, cell_y, cell_x, speed_kmh, coalesce(history_rows, 0) AS history_rows, usual_speed
FROM (${messages})
LEFT JOIN (SELECT cell_y, cell_x, hour, count(*) AS history_rows, avg(speed_kmh) AS usual_speed FROM (${located_history}) GROUP BY ALL)
  USING (cell_y, cell_x, hour)
WHERE located AND event_time IS NOT NULL AND speed_kmh IS NOT NULL
