WITH spans AS (
  SELECT vehicle, point_time, speed_kmh, lead(point_time) OVER timeline AS next_time, lead(speed_kmh) OVER timeline AS next_speed
  FROM (${points}) WHERE isfinite(speed_kmh) WINDOW timeline AS (PARTITION BY vehicle ORDER BY point_time)),
candidates AS (
  SELECT *, time_bucket(INTERVAL 10 SECONDS, point_time) + to_seconds(10 * step) AS grid_time FROM spans, range(7) steps(step))
SELECT vehicle, grid_time,
       CASE WHEN grid_time = point_time THEN speed_kmh
            ELSE speed_kmh + (next_speed - speed_kmh) * epoch(grid_time - point_time) / epoch(next_time - point_time) END AS speed_kmh,
       grid_time > point_time AS interpolated
FROM candidates
WHERE grid_time = point_time OR (grid_time > point_time AND grid_time < next_time AND next_time - point_time <= INTERVAL 60 SECONDS)
