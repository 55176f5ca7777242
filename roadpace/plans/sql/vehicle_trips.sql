SELECT id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS readings, avg(speed_kmh) AS mean_speed,
       coalesce(sum(metres) FILTER (gap_ms <= 300000), 0) AS metres,
       coalesce(sum(gap_ms * previous_congested) FILTER (gap_ms <= 300000), 0)::BIGINT AS congested_ms
FROM (SELECT *, sum(coalesce(gap_ms > 300000, true)::INT) OVER (PARTITION BY id ORDER BY event_time) AS trip FROM (${legs}))
GROUP BY id, trip
