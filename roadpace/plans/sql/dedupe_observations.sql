SELECT id, event_time, max(row_id) AS row_id, arg_max(speed_kmh, row_id) AS speed_kmh, count(*) AS copies,
       count(DISTINCT (type, latitude, longitude, speed_kmh)) > 1 AS conflicting
FROM (${complete_history}) GROUP BY id, event_time
