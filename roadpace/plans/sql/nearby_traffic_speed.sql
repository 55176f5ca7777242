WITH readings AS MATERIALIZED (${located_history})
SELECT r.row_id, count(o.row_id) AS neighbours, count(*) FILTER (o.congested = 1) AS congested_neighbours, avg(o.speed_kmh) AS nearby_speed
FROM readings r LEFT JOIN readings o
  ON o.cell_y = r.cell_y AND o.cell_x = r.cell_x AND o.id <> r.id
 AND o.event_time < r.event_time AND o.event_time >= r.event_time - INTERVAL 1800 SECONDS
GROUP BY r.row_id
