WITH used AS (
  SELECT * FROM (${messages}) WHERE scorable AND located AND lag_us >= -600000000
  QUALIFY row_number() OVER (PARTITION BY id, event_time ORDER BY record_time DESC, topic_partition DESC, topic_offset DESC) = 1),
legs AS (
  SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER timeline) <= 300000000, false) AS continues,
         2 * 6371000 * asin(sqrt(least(1, sin(radians(latitude - lag(latitude) OVER timeline) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(lag(latitude) OVER timeline))
             * sin(radians(longitude - lag(longitude) OVER timeline) / 2) ^ 2))) AS way
  FROM used WINDOW timeline AS (PARTITION BY id ORDER BY event_time))
SELECT id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings, avg(speed_kmh) AS mean_speed,
       sum(CASE WHEN continues THEN way ELSE 0 END) AS metres,
       arg_max(latitude, event_time) AS last_latitude, arg_max(longitude, event_time) AS last_longitude,
       end_time >= (SELECT max(event_time) FROM used) - INTERVAL 300 SECONDS AS is_open
FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY id ORDER BY event_time) AS trip FROM legs)
GROUP BY id, trip
