WITH instants AS (
  SELECT id, event_time, min(speed_kmh) AS speed_kmh,
         coalesce(event_time - lag(event_time) OVER (PARTITION BY id ORDER BY event_time) > INTERVAL 60 SECONDS, true) AS starts
  FROM (${messages}) WHERE id IS NOT NULL AND speed_kmh < 15 AND abs(lag_us) <= 600e6 GROUP BY id, event_time)
SELECT id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings, min(speed_kmh) AS min_speed
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY event_time) AS spell FROM instants)
GROUP BY id, spell HAVING end_time - start_time >= INTERVAL 30 SECONDS
