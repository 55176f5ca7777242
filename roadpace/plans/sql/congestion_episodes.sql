WITH candidates AS (${complete_history}),
flagged AS (
  SELECT *, coalesce(lag(congested) OVER timeline = 0 OR event_time - lag(event_time) OVER timeline > INTERVAL 60 SECONDS, true) AS starts
  FROM (${latest_rows}) WINDOW timeline AS (PARTITION BY id ORDER BY event_time))
SELECT id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings, avg(speed_kmh) AS mean_speed
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY event_time) AS episode FROM flagged WHERE congested = 1)
GROUP BY id, episode
