SELECT from_y, from_x, to_y, to_x, count(*) AS trips, count(DISTINCT id) AS vehicles,
       avg(metres) AS mean_metres, avg(seconds) AS mean_seconds
FROM (
  SELECT id, arg_min(cell_y, event_time) AS from_y, arg_min(cell_x, event_time) AS from_x,
         arg_max(cell_y, event_time) AS to_y, arg_max(cell_x, event_time) AS to_x,
         sum(metres) FILTER (gap_ms <= 300000) AS metres, sum(gap_ms) FILTER (gap_ms <= 300000) / 1000 AS seconds
  FROM (SELECT *, sum(coalesce(gap_ms > 300000, true)::INT) OVER (PARTITION BY id ORDER BY event_time) AS trip FROM (${legs}))
  GROUP BY id, trip HAVING count(*) > 1)
GROUP BY ALL
