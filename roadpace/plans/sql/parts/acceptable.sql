-- The rows of `offered` that name a point and have a finite field; other values become null.
SELECT * FROM (
  SELECT * EXCLUDE (point_time, timestamp, id, type, latitude, longitude, speed_kmh, acceleration, distance, odometer, pos, prediction),
         make_timestamp(epoch_us(point_time)) AS point_time,
         CASE WHEN isfinite(COLUMNS(* EXCLUDE (write_id, vehicle, point_time)))
              THEN COLUMNS(* EXCLUDE (write_id, vehicle, point_time)) END AS '\0'
  FROM offered)
WHERE vehicle <> '' AND point_time IS NOT NULL
  AND coalesce(timestamp, id, type, latitude, longitude, speed_kmh, acceleration, distance, odometer, pos, prediction) IS NOT NULL
